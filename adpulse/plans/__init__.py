"""Multi-step jobs: model training and scoring, mart refresh and checks, restatement merges."""

"""Customer profiles on hand-worked rows."""

import datetime as dt

from adpulse.operators.attribution import dedupe_conversions
from adpulse.operators.profiles import customer_profiles, user_id_map
from adpulse.sources.schemas import CRM_EVENTS_RAW
from tests.test_hand_cases import TS, conv_rows

D = dt.date


def test_spellings_of_one_user_share_a_profile(spark):
    conv = conv_rows(spark, [
        (1, D(2025, 1, 5), 7, " USR-1", "Closed Won", 10.5), (2, D(2025, 1, 3), 8, "USR-1?utm=a\nb?c", "MQL", 99.0),
        (2, D(2025, 1, 3), 8, "USR-1?utm=a\nb?c", "MQL", 99.0), (3, D(2025, 2, 1), 7, "USR-1\u00a0", "Closed Won", None),
        (4, None, 7, "usr-1", "Closed Won", 5.0), (5, D(2025, 1, 1), 7, None, "MQL", None),
    ])
    crm = spark.createDataFrame([
        ("USR-1", D(2025, 3, 1), "Active", 50, TS), (" USR-1", D(2025, 4, 1), "Churned", None, TS), ("USR-2", D(2025, 1, 1), "Active", 5, TS),
    ], CRM_EVENTS_RAW)
    accounts = spark.createDataFrame([("USR-1", 30), ("USR-1 ", 20), ("USR-3", 1)], "user_id string, account_id long")
    got = customer_profiles(user_id_map(conv, crm), dedupe_conversions(conv), crm, accounts).collect()
    assert {tuple(r) for r in got} == {
        ("USR-1", 4, 20, D(2025, 1, 3), 8, 2, 10.5, "Churned", None),
        ("usr-1", 1, None, None, None, 0, 0.0, None, None),
        ("USR-2", 1, None, None, None, 0, 0.0, "Active", 5),
    }

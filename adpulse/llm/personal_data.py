"""Replaces personal data and credentials in texts by surrogates of the same type and format.

A surrogate follows from a secret key and the entity's normal form, so an entity reads the same wherever it occurs, in
any spelling, and two entities never share a surrogate: clashes between surrogates, or with real entities of the corpus,
are found over all documents and drawn again, longer each time, so there is always room. A person is a surname and a given
name of it, drawn one after the other, so relatives keep a common surname; once a document names someone with a title, it loses
that name wherever else it stands. Everything runs on built-in Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Г-н"
#: A secret ends at its closing quote or, without quotes, at white space or any quote. Fewer than four letters and digits are a
#: mask or a line to fill in. Possessive repeats keep long secrets off the stack.
SECRET = "|".join(
    [rf"(?<={q})(?=(?:(?:[^{q}\\\r\n\p{{L}}\p{{N}}]|\\.)*+[\p{{L}}\p{{N}}]){{4}})(?:[^{q}\\\r\n]|\\.){{8,}}+(?={q}|\z)" for q in "\"'"]
    + [r"(?=(?:[^\s\"'\p{L}\p{N}]*+[\p{L}\p{N}]){4})[^\s\"']{8,}+"]
)
#: Country codes of more than one digit, what may not stand before a number without one, and what may not follow it.
COUNTRY = "2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}"
ALONE, ENDS = r"(?<![0-9A-Za-z+])(?<![0-9][.\-/])", r"(?![0-9A-Za-z]|[.\-/][0-9])"
#: Internet addresses, but for local ones and for four one-digit numbers, which are versions or public resolvers.
BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IP = rf"(?<![0-9.])(?!(?:127|0)\.|(?:[0-9]\.){{3}}[0-9](?![0-9]))(?:{BYTE}\.){{3}}{BYTE}(?![0-9]|\.[0-9])"
IP6 = r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])"
#: A word of a name: Smith, McDonald, O'Brien or Smith-Jones.
WORD = r"\p{Lu}(?:\p{L}|['’\-](?=\p{Lu}))+"
#: Kinds of entity in the order in which they are tried: the part that stays as it is, and the part that is replaced. Country
#: codes and the 0 before an area code stay, so a phone number is the same with and without them.
KINDS = [
    ("email", "", r"[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){1,8}"),
    ("secret", r"(?<![A-Za-z])(?i:password|passwd|secret|token|api[_\-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?", f"(?:{SECRET})"),
    ("access_key", r"(?<![A-Za-z0-9])AKIA", r"[A-Z0-9]{16}(?![A-Za-z0-9])"),
    ("ip", "", IP),
    ("ip6", "", IP6),
    ("iban", "", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"),
    ("ssn", "", r"(?<![0-9A-Za-z])(?<![0-9][.\-/])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z]|[.\-/][0-9])"),
    ("phone", r"(?<![0-9A-Za-z])\+[17][ .\-]?", r"\(?[2-9](?:[ .\-)]{0,2}[0-9]){9}(?![0-9])"),
    ("phone", rf"(?<![0-9A-Za-z])\+(?:{COUNTRY})[ .\-/]?(?:\(0\) ?|\(?0)?", r"\(?[1-9](?:[ .\-/)]{0,2}[0-9]){5,11}(?![0-9])"),
    ("phone", r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .\-]?)?(?:\(0(?=[0-9]))?", r"(?:(?<=\(0)[0-9]{1,3}|\([0-9]{2,4})\)[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{3,4}(?![0-9])"),
    ("phone", rf"{ALONE}(?:[18][ .\-])?", rf"(?:[2-9][0-9]{{2}}[ .\-/][2-9][0-9]{{2}}[ .\-][0-9]{{4}}|(?:\([2-9][0-9]{{2}}\) ?|[2-9][0-9]{{2}}[ .\-])[0-9]{{3}}(?:[ .\-][0-9]{{2}}){{2}}){ENDS}"),
    ("phone", f"{ALONE}0", rf"[1-9](?:[0-9]{{0,3}}[ .\-/](?:[0-9]{{5,8}}|[0-9]{{3,4}}[ .\-][0-9]{{3,4}})|(?:[ .\-][0-9]{{2}}){{4}}|[0-9]{{1,3}}[ .\-/][0-9]{{2,3}}(?:[ .\-][0-9]{{2,3}}){{2,3}}){ENDS}"),
    ("card", "", r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ \-][0-9]{4}){3})(?![0-9A-Za-z])"),
    ("name", rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? ", f"{WORD}(?: {WORD})?"),
]
ENTITY = "|".join(f"(?:{head}{body})" for _, head, body in KINDS)
#: Symbols that are drawn anew in secrets; others are separators, which belong to the format.
SYMBOLS = "!#$%&*?@^~"

#: Given names by script and gender, and syllables of surnames by script.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Julia Laura Maria Nina Olivia Paula Sara Sofia".split(),
    ("latin", "m"): "Adam Daniel David Felix Hugo Leon Lucas Martin Oscar Paul Simon Victor".split(),
    ("greek", "f"): "Άννα Ελένη Ειρήνη Ζωή Μαρία Νίκη Σοφία Χαρά".split(),
    ("greek", "m"): "Αλέξης Γιάννης Κώστας Λουκάς Νίκος Παύλος Πέτρος Σταύρος".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Роман".split(),
}
SYLLABLES = {
    "latin": "ba cor del fen gar hol kin lan mer nor pel ran sol tam ver win".split(),
    "greek": "βα γερ δελ ζαν θεν κορ λαν μερ νορ πελ ραν σολ ταμ φεν χολ ψαλ".split(),
    "cyrillic": "ба вер гор дан зор кин лан мер нов пел ран сол там фен хол чер".split(),
}


def _any(kind: Column, options: dict[str, Column]) -> Column:
    return reduce(lambda c, x: c.when(kind == x[0], x[1]), options.items(), F.when(F.lit(False), F.lit(None)))


def describe(surface: Column) -> list[Column]:
    """kind, head (what stays), body (what goes) and normal (equal for all spellings of an entity) of a mention.

    For names, normal is the surname, and given is the title's gender, the given name and the surname, or null without one.
    """
    first = lambda value: reduce(lambda c, x: c.when(surface.rlike(f"^(?:{x[1]}{x[2]})$"), value(*x)), KINDS, F.when(F.lit(False), F.lit(""))).otherwise("")
    kind = first(lambda kind, head, body: F.lit(kind))
    head = first(lambda kind, head, body: F.regexp_extract(surface, f"^({head}){body}$", 1) if head else F.lit(""))
    body = F.expr("substring(surface, length(head) + 1)")
    digits = F.regexp_replace("body", "[^0-9]", "")
    woman = F.when(F.col("head").rlike(f"^(?:{FEMALE})"), "f").otherwise("m")
    secret = F.rtrim(F.translate("body", ascii_uppercase, ascii_lowercase), F.lit(".,;:)]}>"))
    is_name, names = F.col("kind") == "name", F.split(F.lower("body"), " ")
    normal = (
        F.when(F.col("kind").isin("phone", "card", "ssn"), digits)
        .when(F.col("kind") == "secret", secret)
        .when(is_name, F.element_at(names, -1))
        .when(F.col("kind") == "iban", F.replace(F.lower("body"), F.lit(" "), F.lit("")))
        .otherwise(F.lower("body"))
    )
    given = F.when(is_name & (F.size(names) > 1), F.concat_ws(" ", woman, F.lower("body")))
    return [kind.alias("kind"), head.alias("head"), body.alias("body"), normal.alias("normal"), given.alias("given")]


def _byte(stream: Column, i: Column | int) -> Column:
    return F.conv(F.substring(stream, F.lit(2) * i + 1, F.lit(2)), 16, 10).cast("int")


def _luhn(digits: Column) -> Column:
    """The Luhn sum modulo 10; 0 for valid card numbers."""
    double = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    each = F.transform(F.reverse(F.split(digits, "")), lambda c, i: double(c.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10


def _mod97(text: Column) -> Column:
    """The number that an account number stands for, with a to z as 10 to 35, modulo 97."""
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 87)
    return F.aggregate(F.split(text, ""), F.lit(0), lambda n, c: (n * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)


def surrogate(key: str, attempt: int) -> Column:
    """The replacement for (kind, normal), drawn from a keyed digest: digits for digits, letters for letters.

    From the third attempt on it gets longer by one character each time.
    """
    kind, more = F.col("kind"), max(0, attempt - 2)
    filler = F.when(kind.isin("phone", "card", "ssn"), "0" * more).otherwise("z" * more)
    normal = F.when(kind == "email", F.concat(filler, "normal")).otherwise(F.concat("normal", filler))
    draw = lambda what: F.concat(*(F.sha2(F.concat_ws("|", F.lit(key), kind, what, F.lit(attempt), F.lit(i)), 512) for i in range(2)))
    stream = draw(F.col("normal"))
    letters = F.when((kind == "ip6") | F.col("normal").rlike("^[0-9a-f]+$"), "6").otherwise("26")
    byte = lambda s, i: _byte(s, i % 128)
    symbol = lambda s, i: F.substring(F.lit(SYMBOLS), byte(s[0], i) % len(SYMBOLS) + 1, F.lit(1))
    secret = lambda c: (kind == "secret") & (c.rlike(r"\p{L}") | F.lit(SYMBOLS).contains(c))
    other = lambda s, c, i: (
        F.when(c.between("0", "9"), (byte(s[0], i) % 10).cast("string"))
        .when(c.between("a", "z"), F.char(97 + byte(s[0], i) % s[1].cast("int")))
        .when(secret(c), F.when(c.rlike(r"\p{L}"), F.char(97 + byte(s[0], i) % 26)).otherwise(symbol(s, i)))
        .otherwise(c)
    )
    # An element, not an expression, so that the stream is drawn once and not for each character.
    typed = F.transform(F.array(F.array(stream, letters)), lambda s: F.array_join(F.transform(F.split(normal, ""), lambda c, i: other(s, c, i)), ""))[0]
    # The last label of a mail domain stays, as does a fictional 555 exchange; cards keep whether they are valid.
    email = F.concat(F.regexp_extract(typed, r"^(.*\.)[^.]*$", 1), F.regexp_extract(normal, r"([^.]*)$", 1))
    phone = F.when(normal.rlike("^[0-9]{3}555[0-9]{4}$"), F.concat(F.substring(typed, 1, 3), F.lit("555"), F.substring(typed, 7, 4))).otherwise(typed)
    ip = F.concat_ws(".", *((_byte(stream, i) % 150 + 10 + 90 * (i > 0)).cast("string") for i in range(4)))
    if more > 3:
        ip = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(stream, 1 + 4 * i, 4) for i in range(6)))
    checked = F.transform(F.array(typed), lambda t: F.concat(F.substring(normal, 1, 2), F.lit("00"), F.substring(t, F.lit(5), F.length(t))))
    account = F.transform(checked, lambda t: F.concat(F.substring(t, 1, 2), F.lpad((98 - _mod97(F.concat(F.substring(t, F.lit(5), F.length(t)), F.substring(t, 1, 4)))).cast("string"), 2, "0"), F.substring(t, F.lit(5), F.length(t))))[0]

    pick = lambda options, b: F.element_at(F.array(*map(F.lit, options)), b % len(options) + 1)
    script = F.when(F.col("normal").rlike(r"\p{IsCyrillic}"), "cyrillic").when(F.col("normal").rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    syllables = lambda n: _any(script, {k: F.concat(*(pick(v, _byte(stream, i)) for i in range(n))) for k, v in SYLLABLES.items()})
    # Given names are told apart within their surname only, which therefore comes along.
    known = reduce(lambda c, x: c.when((script == x[0][0]) & F.col("normal").startswith(x[0][1]), F.lower(pick(x[1], _byte(stream, 0)))), GIVEN.items(), F.when(F.lit(False), ""))
    given = F.concat_ws(" ", known if attempt < 3 else syllables(attempt), F.element_at(F.split("normal", " "), -1))
    kinds = {"email": email, "phone": phone, "ip": ip, "name": syllables(4 + attempt), "given": given, "iban": account}
    return _any(kind, kinds | dict.fromkeys(("card", "secret", "access_key", "ip6", "ssn"), typed))


def _valid_like(normal: Column, drawn: Column) -> Column:
    """Changes the last digit of a drawn card number so that its Luhn sum equals that of the real one."""
    last = F.substring(drawn, -1, 1).cast("int")
    return F.concat(F.expr("substring(drawn, 1, length(drawn) - 1)"), ((last + _luhn(normal) - _luhn(drawn) + 10) % 10).cast("string"))


def _rendered() -> Column:
    """The surrogate in the spelling of the body: its punctuation and capitals. What it is longer by follows at the end."""
    plain = F.regexp_replace("drawn", "[^0-9a-z]", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(F.col("body"), F.lit(1), i), "[^0-9A-Za-z]", ""))
    at = lambda i: F.substring(plain, before(i) + 1, F.lit(1))
    spelt = F.transform(F.split("body", ""), lambda c, i: F.when(c.rlike("[A-Z]"), F.upper(at(i))).when(c.rlike("[0-9a-z]"), at(i)).otherwise(c))
    rest = F.substring(plain, before(F.length("body")) + 1, F.length(plain))
    # Secrets are drawn character by character, without the punctuation at their end.
    secret = F.zip_with(F.split("body", ""), F.split("drawn", ""), lambda c, d: F.when(c.rlike("[A-Z]"), F.upper(d)).otherwise(F.coalesce(d, c)))
    name = F.initcap(F.concat_ws(" ", F.split_part("drawn_given", F.lit(" "), F.lit(1)), "drawn"))
    name = F.when(F.col("body") == F.upper("body"), F.upper(name)).otherwise(name)
    whole = F.col("kind").isin("ip", "ip6") | ((F.col("kind") == "email") & (F.length("drawn") != F.length("normal")))
    return (
        F.when(F.col("kind") == "name", name)
        .when(whole, F.col("drawn"))
        .when(F.col("kind") == "secret", F.array_join(secret, ""))
        .otherwise(F.concat(F.array_join(spelt, ""), F.when(F.col("kind") == "iban", F.upper(rest)).otherwise(rest)))
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Adds drawn to distinct (kind, normal) rows: different for different entities, and never a real entity.

    A surrogate that several entities draw goes to the first by normal form; the others draw again. Surrogates get longer, so
    even if all values of a format are real, a few more attempts find free ones.
    """
    waiting, settled, attempt = entities, None, 0
    real = entities.filter("kind <> 'given'").select("kind", F.col("normal").alias("taken"))
    while True:
        drawn = waiting.select("kind", "normal", surrogate(key, attempt).alias("drawn"))
        drawn = drawn.withColumn("drawn", F.when(F.col("kind") == "card", _valid_like(F.col("normal"), F.col("drawn"))).otherwise(F.col("drawn")))
        taken = real if settled is None else real.union(settled.select("kind", F.lower("drawn").alias("taken")))
        owners = drawn.groupBy("kind", "drawn").agg(F.min("normal").alias("normal")).withColumn("taken", F.lower("drawn"))
        free = materialize(owners.join(taken, ["kind", "taken"], "left_anti").select("kind", "normal", "drawn"), "surrogates")
        settled = free if settled is None else settled.union(free)
        waiting = materialize(waiting.join(free, ["kind", "normal"], "left_anti"), "clashes")
        attempt += 1
        if waiting.isEmpty():
            return settled


def _replaced(text: Column, pattern: Column, surrogates: Column) -> Column:
    """text with every match of pattern exchanged by a map."""
    found = F.call_function("regexp_extract_all", text, pattern, F.lit(0))
    filled = F.zip_with(F.call_function("split", text, pattern, F.lit(-1)), found, lambda between, surface: F.concat(between, F.coalesce(F.element_at(surrogates, surface), surface, F.lit(""))))
    return F.array_join(filled, "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with every entity in text replaced; all other columns, and texts without entities, stay as they are.

    A null text stays null. doc_id is not needed to be unique: replacements depend on the text alone. Numbers that look
    like phone numbers are taken as such; card and account numbers only if their check sum holds. Phone numbers are compared
    without country code. A name is found behind a title, and then also as full name or surname elsewhere in the same text.
    """
    may = F.coalesce(F.col("text").rlike(f"[0-9@=:]|(?:{FEMALE}|{MALE})"), F.lit(False))
    mentions = F.when(may, F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), 0))).otherwise(F.array().cast("array<string>"))
    rows = materialize(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text"), mentions.alias("mentions")), "mentions")
    dirty = rows.filter(F.size("mentions") > 0).select("row", "text", "mentions", F.xxhash64("text", F.lit(1)).alias("a"), F.xxhash64("text", F.lit(2)).alias("b"))

    surfaces = dirty.select(F.explode("mentions").alias("surface")).distinct()
    for step in zip(("kind", "head", "body", "normal", "given"), describe(F.col("surface"))):
        surfaces = surfaces.withColumn(*step)
    # Only a valid sum makes a run of characters a card or account number; all others are put back as they are.
    account = F.concat(F.expr("substring(normal, 5)"), F.substring("normal", 1, 4))
    valid = F.when(F.col("kind") == "card", _luhn(F.col("normal")) == 0).when(F.col("kind") == "iban", _mod97(account) == 1).otherwise(True)
    surfaces = materialize(surfaces.filter(valid), "surfaces")
    given = surfaces.filter("given is not null").select(F.lit("given").alias("kind"), F.col("given").alias("normal"))
    settled = distinct_surrogates(surfaces.select("kind", "normal").union(given).distinct(), key)
    drawn_given = settled.filter("kind = 'given'").select(F.col("normal").alias("given"), F.col("drawn").alias("drawn_given"))
    spelt = surfaces.join(settled, ["kind", "normal"]).join(drawn_given, "given", "left")
    spelt = spelt.select("surface", "head", "body", (F.col("kind") == "name").alias("is_name"), _rendered().alias("new"))

    parts = dirty.select("a", "b", F.explode("mentions").alias("surface")).distinct().join(spelt, "surface")
    full = F.struct(F.col("body").alias("key"), F.col("new").alias("value"))
    last = F.struct(F.element_at(F.split("body", " "), -1).alias("key"), F.element_at(F.split("new", " "), -1).alias("value"))
    found = parts.groupBy("a", "b").agg(
        F.map_from_entries(F.collect_list(F.struct("surface", F.concat("head", "new")))).alias("whole"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("is_name"), F.array(full, last))))).alias("names"),
    )
    # The same words may be known by two titles; the first reading counts.
    names = F.filter("names", lambda n, i: ~F.exists(F.slice("names", F.lit(1), i), lambda m: m["key"] == n["key"]))
    found = found.select("a", "b", "whole", F.array_sort(names).alias("names"))
    words = F.array_join(F.transform(F.reverse("names"), lambda n: n["key"]), "|")  # a full name comes before its first word
    found = found.select("a", "b", "whole", F.map_from_entries("names").alias("names"), F.concat(F.lit(r"(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})")).alias("pattern"))

    between = F.split("text", ENTITY, -1)
    untitled = F.when(F.size("names") > 0, F.transform(between, lambda t: _replaced(t, F.col("pattern"), F.col("names")))).otherwise(between)
    filled = F.zip_with(untitled, F.regexp_extract_all("text", F.lit(ENTITY), 0), lambda t, surface: F.concat(t, F.coalesce(F.element_at("whole", surface), surface, F.lit(""))))
    changed = dirty.join(found, ["a", "b"], "left").select("row", F.when(F.col("whole").isNull(), F.col("text")).otherwise(F.array_join(filled, "")).alias("text"))
    every = rows.filter(F.size("mentions") == 0).select("row", "text").union(changed)
    return every.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))

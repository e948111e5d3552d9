"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Card numbers (with a valid check digit), phone numbers, IPv4 addresses, dates, social security
numbers, the names of e-mail addresses, and credentials are replaced by other values of the
same format. A keyed Feistel network permutes the values of each format, so equal values get
equal pseudonyms in all documents, different values get different ones, and the key's owner
can undo the change. All else in a text stays as it is; null and empty texts stay null and
empty.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4
KEY_SETTING = "keyedflow.pseudonyms.key"

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
# A phone number with its country code ends before another value that follows it.
FOUR_BY_FOUR = r"\d{4}(?:[ -]\d{4}){3}(?![ -]?\d{4}|\d)"
AFTER_PHONE = rf"{ADDRESS}|{DATE}|{SOCIAL}|{FOUR_BY_FOUR}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}|\d{{13}}"
ABROAD = rf"(?<![\w+])\+[1-9](?:\d{{9,14}}|(?:\)?(?:[ .-](?!{AFTER_PHONE}))?\(?\d){{7,14}})(?!\d)"
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
# A run of digit groups, in which cards may stand beside other numbers.
CARD = rf"(?<!\d)\d(?:\d|[ -](?!{ADDRESS}|{DATE}|{PHONE}|{SOCIAL})\d){{12,}}+"
# One group of digits, or groups of four and more of which only the last may be shorter; no card starts with a year.
CARD_GROUPS = r"^[ -]?(?=(?:[ -]?\d){13,19}$)(?!(?:19|20)\d\d[ -])(?:\d{4,}[ -])*\d+$"
# Words such as "turkey" end in "key" as well, so only some names may stand right before it.
SECRET_NAME = (r"(?i:password|passwd|secret|token|(?<![a-z0-9])(?:(?:access|account|api|app|auth|client|db|host|license|master|pass"
               r"|private|secret|service|session|ssh|user)[_-]?)?key) {0,2}[=:] {0,2}")
# A secret is in quotes, has digits, or is assigned to a password. The first two conditions are there for speed.
CREDENTIAL = (r"AKIA[0-9A-Z]{16}|(?<=[=: \"'])(?=[A-Za-z0-9_-]{8})"
              rf"(?:(?<={SECRET_NAME}[\"'])[A-Za-z0-9_-]+(?=[\"'])|(?=[A-Za-z_-]*\d)(?<={SECRET_NAME}[\"']?)[A-Za-z0-9_-]+"
              r"|(?<=(?i:password|passwd) {0,2}= {0,2})[A-Za-z0-9_-]+)")
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, PHONE, ABROAD, SOCIAL, CARD, CREDENTIAL])

FIRST_DAY = "1900-01-01"
YEARS, YEAR_DAYS = 200, 365


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _add_keyed(text: Column, other: Column, key: str, turn: Column) -> Column:
    """Shift each digit and letter within its own alphabet by a stream keyed by ``other``."""
    stream = F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), other), 256)

    def shift(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(c)

        def turned(first: int, size: int) -> Column:
            return F.char(F.lit(first) + (code - first + step) % size)

        return (F.when(code.between(48, 57), turned(48, 10)).when(code.between(97, 122), turned(97, 26))
                .when(code.between(65, 90), turned(65, 26)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), shift), "")


def permute_text(text: Column, key: str) -> Column:
    """Permute digits and letters; each stays in its alphabet and other characters stay put."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start,
                       lambda s, turn: F.struct(s["b"].alias("a"), _add_keyed(s["a"], s["b"], key, turn).alias("b")),
                       lambda s: F.concat(s["a"], s["b"]))


def _permute_pair(a: Column, b: Column, m: int, n: int, key: str, build) -> Column:
    """Permute (a, b) with 0 <= a < m and 0 <= b < n, then ``build`` a value from it."""
    def turn(s: Column, k: Column) -> Column:
        first = F.pmod(s["a"] + F.xxhash64(F.lit(key), k, s["b"]) % m, F.lit(m))
        second = F.pmod(s["b"] + F.xxhash64(F.lit(key), -k, first) % n, F.lit(n))
        return F.struct(first.alias("a"), second.alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: build(s["a"], s["b"]))


def luhn_sum(digits: Column) -> Column:
    """Sum of digits with every second one from the right, starting at the last but one, doubled."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, size - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add)


def _card(found: Column, key: str) -> Column:
    """Another number with a valid check digit; numbers without one are no cards and stay."""
    digits = F.regexp_replace(found, r"\D", "")
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")

    def place(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(new, at, F.lit(1))).otherwise(c)

    new = F.concat(body, check)
    plain = F.when(found == digits, new).otherwise(F.array_join(F.transform(F.split(found, ""), place), ""))
    return F.when(luhn_sum(digits) % 10 == 0, plain).otherwise(found)


def _cards(found: Column, key: str) -> Column:
    """A run of digit groups with its cards replaced: the whole run if it is one, else those within it."""
    def valid(text: Column) -> Column:
        return _once(F.regexp_replace(text, r"\D", ""), lambda digits: luhn_sum(digits) % 10 == 0)

    def within(groups: Column) -> Column:
        def joined(first: Column, size: Column) -> Column:
            return F.array_join(F.slice(groups, first, size), "")

        def step(s: Column, i: Column) -> Column:
            def replace(size: Column) -> Column:
                card = _once(joined(i, size), lambda text: _card(text, key))
                return F.when(size.isNull(), s).otherwise(F.struct(
                    (i + size).alias("next"), F.concat(s["done"], F.array(joined(s["next"], i - s["next"]), card)).alias("done")))

            fits = F.filter(F.array(*[F.lit(n) for n in (5, 4, 3, 2, 1)]), lambda n: (i + n - 1 <= F.size(groups)) & _once(
                joined(i, n), lambda text: F.when(text.rlike(CARD_GROUPS), valid(text)).otherwise(False)))
            return F.when(i < s["next"], s).otherwise(_once(F.get(fits, F.lit(0)), replace))

        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step,
                           lambda s: F.concat(F.array_join(s["done"], ""), joined(s["next"], F.size(groups) - s["next"] + 1)))

    whole = F.when(found.rlike(r"^(?:[ -]?\d){13,19}+$"), valid(found)).otherwise(False)
    return F.when(whole, _card(found, key)).otherwise(
        _once(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)), within))


def _address(found: Column, key: str) -> Column:
    part = [F.split_part(found, F.lit("."), F.lit(k)).cast("int") for k in (1, 2, 3, 4)]
    new = _permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key,
                        lambda a, b: F.concat_ws(".", *[x.cast("string") for x in (F.floor(a / 256), a % 256,
                                                                                   F.floor(b / 256), b % 256)]))
    return F.when(reduce(lambda x, y: x & y, [p < 256 for p in part]), new).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Another date of the two centuries from 1900, in the same notation.

    A date counts as month first only if it can't be read as day first. Such dates are permuted
    until another one of them is reached, so that no two dates get the same pseudonym.
    """
    notations = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy", "MM.dd.yyyy")

    def date(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def permuted(day: Column) -> Column:
        return _permute_pair(F.floor(day / YEAR_DAYS), day % YEAR_DAYS, YEARS, YEAR_DAYS, key, lambda a, b: a * YEAR_DAYS + b)

    def write(notation: str) -> Column:
        def new(day: Column) -> Column:
            if not notation.startswith("MM"):
                return permuted(day)
            # Two of five days are passed over, so 64 turns are always enough.
            return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(day),
                               lambda at, _: F.when(F.dayofmonth(date(at)) > 12, at).otherwise(permuted(at)))

        read = F.datediff(F.try_to_timestamp(found, F.lit(notation)), F.lit(FIRST_DAY)).cast("long")
        return _once(read, lambda day: F.when(day.between(0, YEARS * YEAR_DAYS - 1), F.date_format(date(new(day)), notation)))

    return F.coalesce(*[write(n) for n in notations], found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    country = F.regexp_extract(found, COUNTRY, 0)
    name = F.substring_index(found, "@", 1)
    return (F.when(F.contains(found, F.lit("@")),
                   F.concat(permute_text(name, key), F.substring(found, F.length(name) + 1, F.length(found))))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(DATE), _date(found, key))
            .when(whole(f"{PHONE}|{ABROAD}"), F.concat(country, permute_text(F.substring(found, F.length(country) + 1, F.length(found)), key)))
            .when(whole(SOCIAL), permute_text(found, key))
            .when(whole(CARD), _cards(found, key))
            .when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substring(found, F.lit(5), F.length(found)), key)))
            .otherwise(permute_text(found, key)))


def pseudonymize(text: Column, key: str) -> Column:
    """The text with every personal value replaced by its pseudonym."""
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    replaced = F.zip_with(between, F.transform(found, lambda x: pseudonym(x, key)),
                          lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike("[0-9@=:]"), F.array_join(replaced, "")).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret in the session setting ``keyedflow.pseudonyms.key``.

    Whoever knows the key can undo the pseudonyms. Without the setting a random key is drawn and kept for
    the session, so equal values are linked in all its results but not in those of other sessions.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymize_documents(docs: DataFrame, key: str | None = None, text_column: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts; ``n_chars``, if there, follows the new text.

    ``key`` is the secret of the pseudonyms; without it that of the session is used (``session_key``).
    """
    key = key or session_key(docs.sparkSession)
    out = docs.withColumn(text_column, pseudonymize(F.col(text_column), key))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType))
    return out


def private_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize_documents(docs)

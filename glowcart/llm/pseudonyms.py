"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Numbers and dates that pass their format's checks are replaced by others of the same format: a
keyed Feistel network permutes the format's values, so equal values stay equal in all documents and
two values never become one.  E-mail names are permuted letter by letter and digit by digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# After +1 or in brackets any area code counts, also those that aren't given out.
PHONE = r"(?<![\d.-])(?:(?:\+1[ .-]?)?\(\d{3}\) ?|\+1[ .-]?\d{3}[ .-]|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])(?:19|20)\d{2}-\d{2}-\d{2}(?![\d-])"
PERSONAL = "|".join([EMAIL, PHONE, ADDRESS, SOCIAL, DATE])
# Card numbers as they are printed, those of 16 digits before longer ones; they may overlap in a row of numbers.
PRINTED = [r"\d{13,19}(?!\d)", r"\d{4}(?:[ -]\d{4}){3}(?!\d)", r"\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)"]
LONG = r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}(?!\d)"
# Digits in any other groups are a card number only if they stand alone.
LOOSE = rf"(?<!\d[ -])\d(?:\d|[ -](?!{'|'.join([PERSONAL, *PRINTED])})\d){{12,18}}(?![ -]?\d)"
CARD_START = r"(?<![\d.-])"
# Days from 1900-01-01 to 2099-12-31 are 17 * 4297.
DATE_SIDES = (17, 4297)


def _digest(key: str, kind: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")).cast("binary"), 512)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def permuted(value: Column, left: Column | int, right: Column | int, key: str, kind: str) -> Column:
    """Another number below ``left * right``; a different one for each ``value``."""
    left, right = (x if isinstance(x, Column) else F.lit(x) for x in (left, right))
    left, right = left.cast("long"), right.cast("long")

    def step(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        added = _number(F.substring(_digest(key, kind, i, F.when(odd, s["r"]).otherwise(s["l"])), 1, 12))
        return F.struct(F.when(odd, (s["l"] + added) % left).otherwise(s["l"]).alias("l"),
                        F.when(odd, s["r"]).otherwise((s["r"] + added) % right).alias("r"))

    start = F.struct(F.floor(value / right).cast("long").alias("l"), (value % right).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["l"] * right + s["r"])


def permuted_name(name: Column, key: str) -> Column:
    """Another name of the same length, with letters, capitals and digits in the same places."""
    def shifted(half: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = _number(F.substr(digest, i % 64 * 2 + 1, F.lit(2)))
            code = F.ascii(c)
            turn = c
            for low, n in ((48, 10), (65, 26), (97, 26)):
                turn = F.when(code.between(low, low + n - 1), F.char((code - low + by) % n + low)).otherwise(turn)
            return turn
        return F.array_join(F.transform(F.split(half, ""), one), "")

    def step(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(F.when(odd, shifted(s["l"], _digest(key, "name", i, s["r"]))).otherwise(s["l"]).alias("l"),
                        F.when(odd, s["r"]).otherwise(shifted(s["r"], _digest(key, "name", i, s["l"]))).alias("r"))

    middle = F.ceil(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), middle).alias("l"), F.substr(name, middle + 1, F.length(name)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn by ``digits``."""
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(form, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; it ends in 0 for valid ones."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _padded(value: Column, width: Column | int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    inner = F.length(digits) - 2
    side = F.floor(inner / 2)
    new = permuted(F.substr(digits, F.lit(2), inner).cast("long"), F.pow(F.lit(10), inner - side), F.pow(F.lit(10), side),
                   key, "card")
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _padded(new, inner))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _refilled(found, F.concat(body, check.cast("string")))


def card_numbers(text: Column) -> Column:
    """All card numbers in ``text`` with a valid check digit, as they are written there."""
    # A lookahead takes up no text, so a number is found whatever stands before it.
    every = F.concat(*(F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({form}))"), F.lit(1))
                       for form in ("|".join(PRINTED), LONG, LOOSE)))
    return F.array_distinct(F.filter(every, lambda c: luhn_sum(_digits(c)) % 10 == 0))


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    own = F.right(digits, F.lit(10)).cast("long")
    # Area codes from 200 stay in their range, as only they can be written without +1 and brackets.
    low = own < 2_000_000_000
    start = F.when(low, 0).otherwise(2_000_000_000)
    new = permuted(own - start, F.when(low, 200_000).otherwise(800_000), 10_000, key, "phone") + start
    return _refilled(found, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), _padded(new, 10)))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    new = permuted(F.aggregate(parts, F.lit(0).cast("long"), lambda v, p: v * 256 + p), 65536, 65536, key, "address")
    written = F.array_join(F.transform(F.array(*map(F.lit, (16777216, 65536, 256, 1))),
                                       lambda n: (F.floor(new / n) % 256).cast("string")), ".")
    return F.when(F.forall(parts, lambda p: p < 256), written).otherwise(found)


def _social(found: Column, key: str) -> Column:
    return _refilled(found, _padded(permuted(_digits(found).cast("long"), 100_000, 10_000, key, "social"), 9))


def _date(found: Column, key: str) -> Column:
    start = F.lit("1900-01-01").cast("date")
    day = F.datediff(found.try_cast("date"), start)
    return F.coalesce(F.date_add(start, permuted(day, *DATE_SIDES, key, "date").cast("int")).cast("string"), found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL`` or card number; values that fail their format's checks stay."""
    name = F.substring_index(found, "@", 1)
    return (F.when(found.contains("@"), F.concat(permuted_name(name, key), F.substr(found, F.length(name) + 1, F.length(found))))
            .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
            .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
            .when(found.rlike(f"^(?:{SOCIAL})$"), _social(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .otherwise(_card(found, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of replaced values.

    Covered are e-mail names (the domain stays), North American phone numbers, card numbers with a valid
    check digit, IPv4 addresses, social security numbers and ISO dates from 1900 to 2099.  The same
    ``key`` always gives the same pseudonyms; keep it secret.  Null texts stay null, with 0 values; text
    around the values is unchanged.  A column named ``n_replaced`` is replaced.
    """
    # A pattern can't tell valid card numbers, so each text's own are added to its pattern.
    cards = F.when(F.col("text").rlike(r"\d(?:[ -]?\d){12}"), card_numbers(F.col("text")))
    pattern = F.when(F.size("_cards") > 0, F.concat(F.lit(f"{PERSONAL}|{CARD_START}(?:"), F.array_join("_cards", "|"),
                                                    F.lit(r")(?!\d)"))).otherwise(PERSONAL)
    # Few texts have digits or @; a plain search spares the others the long pattern.
    found = F.when(F.col("text").rlike("[@0-9]") & ((F.size("_cards") > 0) | F.col("text").rlike(PERSONAL)),
                   F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    rows = (docs.withColumn("_cards", cards).withColumn("_pattern", pattern).withColumn("_found", found)
            .withColumn("_new", F.transform("_found", lambda m: pseudonym(m, key))))
    joined = F.array_join(F.flatten(F.zip_with(F.split("text", F.col("_pattern"), -1), "_new", lambda a, b: F.array(a, b))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return (rows.withColumn("text", F.when(F.col("_found").isNotNull(), joined).otherwise(F.col("text")))
            .withColumn("n_replaced", F.when(F.col("_found").isNotNull(), changed).otherwise(0)).drop("_cards", "_pattern", "_found", "_new"))

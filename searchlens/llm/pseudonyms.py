"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates and
the names in e-mail addresses are found and validated, and each is replaced by
another value of the same format. The replacement is a keyed permutation (a
Feistel network), so equal values stay equal across documents and different
values stay different. Everything runs as Spark expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import read_table, without

ROUNDS = 8
# The session setting that holds the secret key.
KEY_SETTING = "spark.searchlens.pseudonyms.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d./])(?:0?[1-9]|[12]\d|3[01])(?:/(?:0?[1-9]|1[0-2])/|\.(?:0?[1-9]|1[0-2])\.)(?:19|20)\d\d(?![\d/]|\.\d)"
# Month first only where the second number can't be a month.
MONTH_FIRST_DATE = r"(?<![\d./])(?:0?[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01])/(?:19|20)\d\d(?![\d/]|\.\d)"
IP_ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
SOCIAL_SECURITY = (
    r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
    r"|(?<![\d-])(?<!\d )(?!000|666|9)\d{3} (?!00)\d\d (?!0000)\d{4}(?! ?\d|-)"
)
PHONE = (
    r"(?<![\d+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\d)|(?<![\d+])\+\d{10,15}(?!\d)"
    # A country code, or a leading 0, and groups of digits.
    r"|(?<![\d+])\+(?=(?:\d[ .-]?){9,14}\d(?!\d))\d{1,3}(?:[ .-]\d{1,4}){2,5}(?!\d)"
    r"|(?<![\d+(.-])(?<!\d )(?=(?:\d ?){9,10}\d(?! ?\d))0\d{2,4} \d{3,4} \d{3,4}"
)
DOTTED_CARD = r"(?<![\d.])\d{4}(?:\.\d{4}){3}(?!\d|\.\d)"
# Digits in groups, of which some may be a card number; what another pattern matches is no part of them.
_OTHER = "|".join([EMAIL, DAY_FIRST_DATE, MONTH_FIRST_DATE, ISO_DATE, IP_ADDRESS, SOCIAL_SECURITY, PHONE])
CARD = rf"(?<![\d-])\d(?:\d|[ -](?!{_OTHER})\d){{12,}}+"
# The most groups that a card number is written in, where other numbers stand beside it.
CARD_GROUPS = 5
# Dates before the patterns they could be part of.
_NUMBERS = "|".join([DAY_FIRST_DATE, MONTH_FIRST_DATE, ISO_DATE, IP_ADDRESS, DOTTED_CARD, SOCIAL_SECURITY, PHONE, CARD])
# Most characters begin no number, so one look at them spares all these patterns.
ANY = rf"{EMAIL}|(?=[\d+(])(?:{_NUMBERS})"

# 1900-01-01 to 2099-12-31 are 73,049 = 17 x 4,297 days.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)
# Turns after which a month-first date has found a day above 12: no key needs nearly as many.
MONTH_FIRST_TURNS = 40


def _noise(key: str, turn: Column, size: Column, value: Column) -> Column:
    """A keyed number below 2^60 for one turn of a permutation."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), size.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of the pairs below (``left_size``, ``right_size``), as a struct (l, r).

    In turn, each half is shifted by a keyed function of the other.
    """

    def turn(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        size = left_size + right_size
        return F.struct(
            F.when(odd, s["l"]).otherwise((s["l"] + _noise(key, i, size, s["r"])) % left_size).alias("l"),
            F.when(odd, (s["r"] + _noise(key, i, size, s["l"])) % right_size).otherwise(s["r"]).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permute_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of the strings of 2 to 18 digits of each length."""

    def halves(text: Column) -> Column:
        left = F.floor(F.length(text) / 2).cast("int")
        right = F.length(text) - left
        mixed = permute(
            F.substr(text, F.lit(1), left),
            F.substr(text, left + 1, right),
            F.rpad(F.lit("1"), left + 1, F.lit("0")).cast("long"),
            F.rpad(F.lit("1"), right + 1, F.lit("0")).cast("long"),
            key,
        )
        return _bind(
            mixed,
            lambda m: F.concat(
                F.lpad(m["l"].cast("string"), left, F.lit("0")), F.lpad(m["r"].cast("string"), right, F.lit("0"))
            ),
        )

    return _bind(digits, halves)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def at(i: Column) -> Column:
        char = F.substr(value, i, F.lit(1))
        return F.when(
            char.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i))), F.lit(1))
        ).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")


def _card(value: Column, key: str) -> Column:
    """Another card number with a right check digit; a number whose check digit is wrong is no card and stays."""

    def checked(payload: Column) -> Column:
        ends = F.array(*[F.lit(str(d)) for d in range(10)])
        return F.concat(payload, F.filter(ends, lambda d: F.call_function("luhn_check", F.concat(payload, d)))[0])

    payload = F.substr(_digits(value), F.lit(1), F.length(_digits(value)) - 1)
    new = _bind(_bind(permute_digits(payload, key), checked), lambda d: _in_format(value, d))
    return F.when(F.call_function("luhn_check", _digits(value)), new).otherwise(value)


def _cards(value: Column, key: str) -> Column:
    """``value``, groups of digits, with each card number among them replaced, and their number, as a struct (text, n).

    A card number is one group, or several of which all but the last have four
    digits or more; 16 digits go before other lengths, so that a security code
    or date beside a card is not taken for a part of it. Where there is none,
    the groups together may be one.
    """

    def length_from(groups: Column, i: Column) -> Column:
        """How many groups from the ``i``-th on are a card number; null if none are."""

        def checked(count: Column) -> Column:
            digits = _digits(F.array_join(F.slice(groups, i, count), ""))
            fits = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
            long = F.forall(F.slice(groups, i, count - 1), lambda group: F.length(group) > 4)  # with its separator
            return F.when(fits & long, F.struct(F.length(digits) == 16, F.length(digits), count.alias("count")))

        counts = F.sequence(F.lit(1), F.least(F.lit(CARD_GROUPS), F.size(groups) - i + 1))
        return F.array_max(F.transform(counts, checked))["count"]

    def state(text: Column, n: Column, skip: Column) -> Column:
        return F.struct(text.alias("text"), n.alias("n"), skip.alias("skip"))

    def replaced(groups: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            def from_here(count: Column) -> Column:
                card = _card(F.array_join(F.slice(groups, i, count), ""), key)
                return F.when(count.isNull(), state(F.concat(s["text"], F.get(groups, i - 1)), s["n"], F.lit(0))).otherwise(
                    state(F.concat(s["text"], card), s["n"] + 1, count - 1)
                )

            return F.when(s["skip"] > 0, state(s["text"], s["n"], s["skip"] - 1)).otherwise(
                _bind(length_from(groups, i), from_here)
            )

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), state(F.lit(""), F.lit(0), F.lit(0)), step)

    whole = F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    return _bind(
        _bind(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), replaced),
        lambda s: F.when((s["n"] == 0) & whole, F.struct(_card(value, key).alias("text"), F.lit(1).alias("n"))).otherwise(
            F.struct(s["text"].alias("text"), s["n"].alias("n"))
        ),
    )


def _last_digits(value: Column, count: int, key: str) -> Column:
    """``value`` with its last ``count`` digits permuted; what stands before them (a country code) stays."""

    def mixed(digits: Column) -> Column:
        kept = F.length(digits) - count
        return F.concat(F.substr(digits, F.lit(1), kept), permute_digits(F.substr(digits, kept + 1, F.lit(count)), key))

    return _bind(_bind(_digits(value), mixed), lambda d: _in_format(value, d))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address: the two pairs of octets are the halves."""
    part = F.transform(F.split(value, "[.]"), lambda octet: octet.cast("long"))
    size = F.lit(65536).cast("long")
    mixed = _bind(part, lambda o: permute(o[0] * 256 + o[1], o[2] * 256 + o[3], size, size, key))
    return _bind(
        mixed,
        lambda m: F.concat_ws(
            ".", *[f(m[h]).cast("string") for h in ("l", "r") for f in (lambda x: F.shiftright(x, 8), lambda x: x % 256)]
        ),
    )


def _date(value: Column, pattern: str, key: str, month_first: bool = False) -> Column:
    """Another day from 1900 to 2099 in the same notation; a day that no calendar has stays.

    A month-first date is permuted until its day is above 12 again, so that it
    can't be read as a day-first one.
    """
    left, right = (F.lit(n).cast("long") for n in DATE_SIDES)
    first = F.lit(FIRST_DAY).cast("date")

    def moved(n: Column) -> Column:
        return _bind(permute(F.floor(n / right), n % right, left, right, key), lambda m: m["l"] * right + m["r"])

    def on(n: Column) -> Column:
        return F.date_add(first, n.cast("int"))

    def again(n: Column, turn: Column) -> Column:
        return F.when((turn > 1) & (F.dayofmonth(on(n)) > 12), n).otherwise(moved(n))

    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first).cast("long")
    turns = F.sequence(F.lit(1), F.lit(MONTH_FIRST_TURNS if month_first else 1))
    return F.coalesce(F.date_format(on(F.aggregate(turns, day, again)), pattern), value)


def _email(value: Column, key: str) -> Column:
    """Another name at the same domain: the letters and digits of each half are shifted by a key and the other half."""
    name = F.substring_index(value, "@", 1)
    alphabets = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), F.lower(other)), 256)

        def char(i: Column) -> Column:
            c = F.substr(half, i, F.lit(1))
            by = F.conv(F.substr(noise, (i - 1) % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            new = [
                F.when(F.instr(F.lit(a), c) > 0, F.substr(F.lit(a), (F.instr(F.lit(a), c) - 1 + by) % len(a) + 1, F.lit(1)))
                for a in alphabets
            ]
            return F.coalesce(*new, c)

        return F.when(half == "", half).otherwise(
            F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), char), "")
        )

    def turn(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, s["l"]).otherwise(shifted(s["l"], s["r"], i)).alias("l"),
            F.when(odd, shifted(s["r"], s["l"], i)).otherwise(s["r"]).alias("r"),
        )

    middle = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), middle).alias("l"), F.substr(name, middle + 1, F.length(name)).alias("r"))
    mixed = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))
    return F.concat(mixed, F.substr(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one string that :data:`ANY` matched and the number of values replaced, as a struct (text, n).

    A string that fails validation stays, with 0.
    """

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    padded = F.length(value) == len("dd/MM/yyyy")
    new = (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(ISO_DATE), _date(value, "yyyy-MM-dd", key))
        .when(whole(DAY_FIRST_DATE) & padded & value.contains("/"), _date(value, "dd/MM/yyyy", key))
        .when(whole(DAY_FIRST_DATE) & padded, _date(value, "dd.MM.yyyy", key))
        .when(whole(DAY_FIRST_DATE) & value.contains("/"), _date(value, "d/M/yyyy", key))
        .when(whole(DAY_FIRST_DATE), _date(value, "d.M.yyyy", key))
        .when(whole(MONTH_FIRST_DATE) & padded, _date(value, "MM/dd/yyyy", key, month_first=True))
        .when(whole(MONTH_FIRST_DATE), _date(value, "M/d/yyyy", key, month_first=True))
        .when(whole(IP_ADDRESS), _address(value, key))
        .when(whole(DOTTED_CARD), _card(value, key))
        .when(whole(SOCIAL_SECURITY), _last_digits(value, 9, key))
        .when(whole(PHONE), _last_digits(value, 10, key))
    )
    return _bind(
        new,
        lambda text: F.when(text.isNull(), _cards(value, key)).otherwise(
            F.struct(text.alias("text"), (text != value).cast("int").alias("n"))
        ),
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``, the number of replacements.

    All else in a text stays as it is; a null text stays null with 0
    replacements. An input column ``replaced`` is replaced.
    """
    out = without(docs, "replaced", "_found", "_new")
    text = F.col("text")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    out = out.withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    out = out.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key)))
    # The text between the matches, with the new values put back in between.
    parts = F.split(text, ANY, -1)
    joined = F.array_join(
        F.transform(parts, lambda part, i: F.concat(part, F.coalesce(F.get("_new", i)["text"], F.lit("")))), ""
    )
    changed = F.aggregate("_new", F.lit(0), lambda total, new: total + new["n"])
    return (
        out.withColumn("replaced", changed)
        .withColumn("text", F.when(F.col("replaced") > 0, joined).otherwise(text))
        .drop("_found", "_new")
    )


def secret_key(spark: SparkSession) -> str:
    """The key of the session setting :data:`KEY_SETTING`; where it is unset, the session gets a random one."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, secret_key(spark))

"""Pseudonyms for personal data in texts that keep the format, so that equal values stay linked.

Numbers and dates go through a keyed Feistel network over exactly the values their format allows: different values
get different pseudonyms, and a pseudonym is again a valid card number, telephone number, address or date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: An address starts with the first letter, digit or underscore of a run, or after another address.  So a run is read once.
EMAIL = r"(?:(?<![A-Za-z0-9_][.+-]{0,9})|(?<=\G[.+-]{0,9}))[A-Za-z0-9_][A-Za-z0-9_.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"(?<![0-9])(?:19|20)[0-9]{2}([-/])[01][0-9]\1[0-3][0-9](?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
PATTERN = "|".join([EMAIL, DATE, ADDRESS, PHONE, SOCIAL, CARD])


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all other columns are unchanged.

    Replaced are e-mail addresses, dates from 1901 to 2040, IPv4 addresses, North American telephone and social
    security numbers, and payment card numbers with a valid check digit.  Strings that fail their validation stay.
    Null and empty texts stay as they are.  The same ``key`` gives the same pseudonyms in every run.
    """
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    # What stands between the matches, and the matches' pseudonyms, in turn.
    joined = F.zip_with(
        F.split("text", PATTERN, -1),
        F.transform(found, lambda m: _pseudonym(m, key)),
        lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))),
    )
    text = F.when(F.col("text").rlike("[0-9@]"), F.array_join(joined, "")).otherwise(F.col("text"))
    return docs.withColumn("text", text)


def _pseudonym(match: Column, key: str) -> Column:
    return (
        F.when(match.contains("@"), _email(match, key))
        .when(match.rlike(f"^{DATE}$"), _date(match, key))
        .when(match.rlike(f"^{ADDRESS}$"), _address(match, key))
        .when(match.rlike(f"^{PHONE}$"), _phone(match, key))
        .when(match.rlike(f"^{SOCIAL}$"), _social(match, key))
        .when(F.call_function("luhn_check", _digits(match)), _card(match, key))
        .otherwise(match)
    )


def permuted(high: Column, low: Column, highs: Column | int, lows: Column | int, key: str) -> Column:
    """A keyed permutation of the pairs (high, low) with 0 <= high < highs and 0 <= low < lows.

    Each round adds a keyed hash of one half to the other, modulo its range, which can be undone.
    """
    highs, lows = (F.lit(x).cast("long") for x in (highs, lows))
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))

    def mixed(half: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), step, highs, lows, half, F.lit(key)), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def step(pair: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, (pair["a"] + mixed(pair["b"], i) % highs) % highs).otherwise(pair["a"])
        b = F.when(i % 2 == 1, (pair["b"] + mixed(pair["a"], i) % lows) % lows).otherwise(pair["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for an expression that uses it more than once."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _refilled(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order."""
    before = lambda i: F.length(_digits(F.substring(match, F.lit(1), i + 1)))
    fill = lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, before(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(match, ""), fill), "")


def _email(match: Column, key: str) -> Column:
    """A keyed name of 20 letters before the same domain; addresses differ from each other in either case alike."""
    name = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(match), F.lit(key)), 256), 1, 20), "0123456789", "ghijklmnop")
    return F.concat(name, F.regexp_extract(match, "@.*", 0))


def _date(match: Column, key: str) -> Column:
    """Another day of the same 28 years. Every such span from 1901 on has 10,227 = 21 * 487 days."""
    day = F.datediff(F.try_to_date(F.regexp_replace(match, "/", "-"), "yyyy-MM-dd"), F.lit("1901-01-01").cast("date"))

    def moved(n: Column) -> Column:
        within = n % 10227
        new = permuted(F.floor(within / 487), within % 487, 21, 487, key + "date")
        total = _with(new, lambda p: p["a"] * 487 + p["b"]) + n - within
        date = F.date_add(F.lit("1901-01-01").cast("date"), total.cast("int"))
        return F.when(n.between(0, 5 * 10227 - 1), _refilled(match, F.date_format(date, "yyyyMMdd"))).otherwise(match)

    return _with(day, moved)


def _address(match: Column, key: str) -> Column:
    part = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    new = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key + "address")
    shown = lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)
    return F.when(F.forall(part, lambda x: x < 256), _with(new, shown)).otherwise(match)


def _phone(match: Column, key: str) -> Column:
    """Area and exchange codes from 200 on, which valid numbers have, stay there, and so do those below.

    A leading country code stays.
    """
    digits = _digits(match)
    number = lambda start, n: F.substring(F.right(digits, F.lit(10)), start, n).cast("long")
    parts = F.struct(number(1, 3).alias("area"), number(4, 3).alias("exchange"), number(7, 2).alias("left"), number(9, 2).alias("right"))

    def moved(n: Column) -> Column:
        least = [F.when(n[code] < 200, 0).otherwise(200) for code in ("area", "exchange")]
        highs, lows = (F.when(n[code] < 200, 20000).otherwise(80000) for code in ("area", "exchange"))
        high, low = (n["area"] - least[0]) * 100 + n["left"], (n["exchange"] - least[1]) * 100 + n["right"]

        def shown(p: Column) -> Column:
            codes = (F.lpad((F.floor(p[half] / 100) + start).cast("string"), 3, "0") for half, start in zip("ab", least))
            line = F.lpad(((p["a"] % 100) * 100 + p["b"] % 100).cast("string"), 4, "0")
            return F.concat(F.when(F.length(digits) == 11, "1").otherwise(""), *codes, line)

        return _with(permuted(high, low, highs, lows, key + "phone"), shown)

    return _with(_with(parts, moved), lambda d: _refilled(match, d))


def _social(match: Column, key: str) -> Column:
    digits = _digits(match)
    new = permuted(F.substring(digits, 1, 4), F.substring(digits, 5, 5), 10**4, 10**5, key + "social")
    shown = lambda p: F.concat(F.lpad(p["a"].cast("string"), 4, "0"), F.lpad(p["b"].cast("string"), 5, "0"))
    return _with(_with(new, shown), lambda d: _refilled(match, d))


def _card(match: Column, key: str) -> Column:
    """The first digit stays, the last is the new check digit, and those between are permuted."""
    digits = _digits(match)
    inner = F.length(digits) - 2
    half = F.floor(inner / 2).cast("int")
    rest = inner - half
    high, low = F.substring(digits, F.lit(2), half), F.substring(digits, half + 2, rest)
    power = lambda n: F.pow(F.lit(10), n).cast("long")
    new = permuted(high, low, power(half), power(rest), key + "card")
    shown = lambda p: F.concat(F.left(digits, F.lit(1)), F.lpad(p["a"].cast("string"), half, F.lit("0")), F.lpad(p["b"].cast("string"), rest, F.lit("0")))
    checked = lambda d: F.concat(d, F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: c.cast("string")), lambda c: F.call_function("luhn_check", F.concat(d, c)))[0])
    return _with(_with(_with(new, shown), checked), lambda d: _refilled(match, d))

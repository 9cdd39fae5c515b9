"""Format-preserving pseudonyms for personal data in texts, in column expressions only.

A number or date that passes its own validity test is replaced by another one of the same
format that passes it too. The mapping is a keyed permutation (a Feistel network), so equal
values stay equal in every document and different values never meet, yet nothing can be
read back without the key.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import between, joined, matches, unused_names

ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])"
DATE = (r"(?<![\w/-])(?<![0-9]\.)(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
        r"(?:(?![\w/-]|\.[0-9])|(?=T[0-9]{2}))")
PHONE = (r"(?:(?<![\w+])\+[0-9]{1,3}[ -]?(?:(?:\([0-9]{2,4}\)|[0-9]{2,4})[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}|[0-9]{1,3}(?:[ -][0-9]{2}){3,4})"
         r"|(?<!\w)\([0-9]{2,4}\)[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![ -]?[0-9]{4}))(?![\w-])")
# Without a country code: ten digits as 3-3-4, or a leading zero and then one or two gaps.
# The latter must have no number beside it, as it could be part of a list.
NATIONAL = (r"(?<![\w.+-])(?:[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}"
            r"|(?<![0-9] )0[1-9][0-9]{1,3}[ -][0-9]{3,4}[ -]?[0-9]{3,4}(?! [0-9]))(?![\w-]|\.[0-9])")
# Addresses of networks in use (2000::/3, fc00::/7 and fe80), so that times and code don't count.
GROUP = "[0-9a-fA-F]{1,4}"
LONG_ADDRESS = (rf"(?<![\w:.])(?:[23][0-9a-fA-F]{{3}}|[fF][cCdD][0-9a-fA-F]{{2}}|[fF][eE]80)"
                rf"(?:(?::{GROUP}){{7}}|(?::{GROUP}){{0,5}}::{GROUP}(?::{GROUP}){{0,5}})(?![\w:])")
ACCOUNT = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
# Cards are 13 to 19 digits unbroken or in the groups that are printed on them, with one separator
# throughout. A short group after four groups of four may belong to the card or be a number of its own.
MARKS = (" ", "-", "[.]")
FOURS = "|".join(f"[0-9]{{4}}(?:{mark}[0-9]{{4}}){{3}}" for mark in MARKS)
GROUPED = "|".join(f"[0-9]{{4}}(?:{mark}[0-9]{{4}}){{3}}{mark}[0-9]{{1,4}}(?![\\w/-]|[.][0-9]|{mark}[0-9]{{4}}(?![0-9]))|[0-9]{{4}}{mark}[0-9]{{6}}{mark}[0-9]{{4,5}}"
                   f"|[0-9]{{4}}{mark}[0-9]{{4}}{mark}[0-9]{{5}}|[0-9]{{6}}{mark}[0-9]{{13}}" for mark in MARKS)
CARD = rf"(?<![\w-])(?:[0-9]{{13,19}}|{GROUPED}|{FOURS})(?![\w-])"
PERSONAL = "|".join([EMAIL, ACCOUNT, LONG_ADDRESS, PHONE, ADDRESS, DATE, SOCIAL, CARD, NATIONAL])
BLOCK_DAYS = 256  # a date moves within a block of 256 x 256 days, about 179 years
FIRST_DAY = date(1, 1, 1).toordinal() - date(1970, 1, 1).toordinal()
BLOCKS = 55  # whole blocks up to the year 9868
# Days after the twelfth in four years with a leap year, as month, day and number of the year.
LATE_DAYS = [f"{day:%m%d}{day.year - 2004}" for day in (date(2004, 1, 1) + timedelta(n) for n in range(4 * 365 + 1)) if day.day > 12]


def _mixed(key: str, kind: str, number: Column, value: Column) -> Column:
    """A keyed 48-bit number from a round's number and one half of the value."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), value.cast("string")), 256), 1, 12), 16, 10).cast("long")


def permuted(a: Column, b: Column, size_a: Column, size_b: Column, key: str, kind: str) -> Column:
    """Permute the pairs with ``a`` under ``size_a`` and ``b`` under ``size_b``: the halves
    take turns in adding a keyed function of the other."""
    def turn(halves: Column, number: Column) -> Column:
        return F.when(number % 2 == 1, F.struct(((halves.a + _mixed(key, kind, number, halves.b)) % size_a).alias("a"), halves.b.alias("b"))) \
            .otherwise(F.struct(halves.a.alias("a"), ((halves.b + _mixed(key, kind, number, halves.a)) % size_b).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 18)."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    value = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), power(left), power(right), key, kind)
    return F.transform(F.array(value), lambda v: F.concat(F.lpad(v.a.cast("string"), left, "0"), F.lpad(v.b.cast("string"), right, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""
    size = F.length(digits)
    doubled = F.transform(F.split(digits, "(?<=.)(?=.)"), lambda d, i: F.when((size - i) % 2 == 0, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")).cast("long"))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + d)


def in_layout(found: Column, digits: Column, kind: str = "0-9") -> Column:
    """``found`` with its digits replaced in order and everything else left in place."""
    count = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), f"[^{kind}]", ""))
    return F.array_join(F.transform(F.split(found, "(?<=.)(?=.)"), lambda c, i: F.when(c.rlike(f"[{kind}]"), F.substring(digits, count(i), F.lit(1))).otherwise(c)), "")


def _card(found: Column, key: str) -> Column:
    """The match may hold a card and a number beside it; the first reading that passes the
    Luhn test is replaced, the whole match before its parts."""
    only = lambda pattern: F.regexp_extract(found, pattern, 0)
    readings = F.array(found, only(f"^(?:{FOURS})"), only(f"(?:{FOURS})$"), only("(?<=[ .-])[0-9]{13}$"))
    number = lambda c: F.regexp_replace(c, "[^0-9]", "")
    valid = F.filter(readings, lambda c: F.length(number(c)).between(13, 19) & (luhn_sum(number(c)) % 10 == 0))

    def changed(card: Column) -> Column:
        digits = number(card)
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return F.transform(F.array(body), lambda b: F.replace(found, card, in_layout(card, F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))))[0]

    return F.get(F.transform(F.slice(valid, 1, 1), changed), F.lit(0))


def _phone(found: Column, key: str) -> Column:
    country = F.regexp_extract(found, r"^\+[0-9]{1,3}(?=[ (-])|^\+[0-9]|^0[0-9]|^[2-9][0-9]{2}", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, in_layout(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    value = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key, "address")
    text = F.transform(F.array(value), lambda v: F.concat_ws(".", *[x.cast("long").cast("string") for x in (F.floor(v.a / 256), v.a % 256, F.floor(v.b / 256), v.b % 256)]))[0]
    return F.when(~F.exists(octets, lambda o: o > 255), text)


def _long_address(found: Column, key: str) -> Column:
    """The first group stays, the other digits are permuted as one number in two halves."""
    rest = F.lower(F.substring(found, F.lit(5), F.length(found)))
    digits = F.regexp_replace(rest, ":", "")
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    number = lambda part: F.coalesce(F.conv(part, 16, 10).cast("long"), F.lit(0).cast("long"))
    size = lambda n: F.pow(F.lit(16.0), n).cast("long")
    value = permuted(number(F.substring(digits, F.lit(1), left)), number(F.substring(digits, left + 1, right)), size(left), size(right), key, "long address")
    text = F.transform(F.array(value), lambda v: F.concat(F.when(left > 0, F.lpad(F.lower(F.hex(v.a)), left, "0")).otherwise(""), F.lpad(F.lower(F.hex(v.b)), right, "0")))[0]
    return F.concat(F.substring(found, 1, 4), in_layout(rest, text, "0-9a-f"))


def account_rest(account: Column) -> Column:
    """An account number modulo 97 with its first four characters moved to the end: 1 if valid."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0).cast("long"),
                       lambda rest, c: (rest * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.conv(c, 36, 10).cast("long")) % 97)


def _account(found: Column, key: str) -> Column:
    """Country and letters stay, the last 18 digits are permuted and the check digits follow.
    Up to three words in capitals behind the number may belong to the match."""
    plain = lambda c: F.regexp_replace(c, " ", "")
    digits = lambda c: F.regexp_replace(F.substring(c, F.lit(5), F.length(c)), "[^0-9]", "")
    readings = F.array(found, *[F.regexp_replace(found, f"(?: [A-Z0-9]+){{{n}}}$", "") for n in (1, 2, 3)])
    valid = F.filter(readings, lambda c: (F.length(plain(c)) >= 15) & (F.length(digits(c)) >= 8) & (account_rest(plain(c)) == 1))

    def changed(account: Column) -> Column:
        own = digits(account)
        kept = F.greatest(F.length(own) - 18, F.lit(0))
        moved = F.concat(F.substring(own, F.lit(1), kept), permuted_digits(F.substring(own, kept + 1, F.length(own)), key, "account"))
        body = in_layout(F.substring(account, F.lit(5), F.length(account)), moved)
        country = F.substring(account, 1, 2)
        return F.transform(F.array(body), lambda b: F.replace(found, account, F.concat(
            country, F.lpad((98 - account_rest(F.concat(country, F.lit("00"), plain(b)))).cast("string"), 2, "0"), b)))[0]

    return F.get(F.transform(F.slice(valid, 1, 1), changed), F.lit(0))


def _date(found: Column, key: str) -> Column:
    """Day before month, unless only month before day gives a date. The latter dates are
    permuted among themselves, within 1904 to 2099."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    year_first = found.rlike("^[0-9]{4}")
    part = lambda at, size: F.substring(digits, at, size)
    iso = F.when(year_first, F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2))).otherwise(F.concat_ws("-", part(5, 4), part(3, 2), part(1, 2)))
    day = F.unix_date(iso.try_cast("date")) - FIRST_DAY
    size = BLOCK_DAYS * BLOCK_DAYS
    value = permuted(F.floor(day % size / BLOCK_DAYS), day % BLOCK_DAYS, F.lit(BLOCK_DAYS), F.lit(BLOCK_DAYS), key, "date")
    moved = F.transform(F.array(value), lambda v: F.date_from_unix_date((F.floor(day / size) * size + v.a * BLOCK_DAYS + v.b + FIRST_DAY).cast("int")))[0]
    usual = F.when((day >= 0) & (day < BLOCKS * size), F.when(year_first, F.date_format(moved, "yyyyMMdd")).otherwise(F.date_format(moved, "ddMMyyyy")))

    late, year = F.lit(LATE_DAYS), part(5, 4).cast("int") - 1904
    place = F.array_position(late, F.concat(part(1, 4), (year % 4).cast("string")))
    other = permuted(F.floor(year / 4), place - 1, F.lit(49), F.lit(len(LATE_DAYS)), key, "late day")
    month_first = F.transform(F.array(other), lambda v: F.transform(F.array(F.get(late, v.b.cast("int"))), lambda d: F.concat(
        F.substring(d, 1, 4), (1904 + 4 * v.a + F.substring(d, 5, 1).cast("int")).cast("string")))[0])[0]
    american = F.when(found.contains("/") & ~year_first & year.between(0, 195) & (place > 0), month_first)
    return F.transform(F.array(F.when(day.isNotNull(), usual).otherwise(american)), lambda new: F.when(new.isNotNull(), in_layout(found, new)))[0]


def pseudonym(found: Column, key: str) -> Column:
    """Pseudonym of one match; a match that fails its validity test stays as it is."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256)
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    kinds = [
        (found.contains("@"), F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.invalid"))),
        (found.rlike("^[+(]") | whole(NATIONAL), _phone(found, key)),
        (whole(LONG_ADDRESS), _long_address(found, key)),
        (whole(ADDRESS), _address(found, key)),
        (whole(DATE), _date(found, key)),
        (whole(SOCIAL), in_layout(found, permuted_digits(F.regexp_replace(found, "-", ""), key, "social"))),
    ]
    chosen = reduce(lambda done, kind: done.when(*kind), kinds[1:], F.when(*kinds[0])).otherwise(_card(found, key))
    return F.coalesce(F.when(whole(ACCOUNT), _account(found, key)), chosen, found)


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced, plus ``n_replaced``.

    E-mail addresses get a keyed name at a domain that cannot exist. Phone numbers keep the
    country or area code, card and account numbers (IBAN) valid check digits, IP addresses,
    dates and social security numbers their form. Values are linked if they are written the
    same way. Null and empty texts stay as they are with 0 replacements; columns beside the
    text are not touched, but one named ``n_replaced`` is overwritten. Raises ValueError
    without a key, as anybody could undo the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col(text_column)
    old, new = unused_names(docs, "found", "new")
    changed = (docs.withColumn(old, F.when(text.rlike(PERSONAL), matches(text, PERSONAL)))
               .withColumn(new, F.transform(old, lambda m: pseudonym(m, key))))
    count = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    return (changed.withColumn(text_column, F.when(F.col(new).isNotNull(), joined(between(text, PERSONAL), F.col(new))).otherwise(text))
            .withColumn("n_replaced", F.when(F.col(old).isNotNull(), count).otherwise(0)).drop(old, new))

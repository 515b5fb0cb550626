"""Format-preserving pseudonyms for personal data.

Card numbers, telephone numbers, social security numbers, network addresses
and dates are recognised by form, validated, and permuted within their own
format by a keyed Feistel network: a card stays a valid card of the same
length and layout, a date stays a date. The permutation is one to one and
depends only on the key, so equal values stay linked across documents and
different values stay different. E-mail addresses have no fixed format to
permute; each becomes an address made from a keyed digest.

Everything is built from DataFrame functions. Only the recognised values go
through the network, so the cost of a text is that of one pattern search.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import table
from fleetcast.session import job_folder
from fleetcast.sources.stores import store_exists

ROUNDS = 10
#: Setting of the Spark session with the secret key of all pseudonyms.
KEY_SETTING = "spark.fleetcast.pseudonyms.secret"
#: International country codes of one and two digits; all others have three.
SHORT_CODES = r"^(?:1|7|2[07]|3[0123469]|4[013456789]|5[12345678]|6[0123456]|8[1246]|9[0123458])"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{8,15}(?!\d)|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])"
DATE = r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w-])"
ANY = "|".join([EMAIL, CARD, PHONE, ADDRESS, SOCIAL, DATE])

#: Dates are permuted among all days of 1900 to 2099: 17 * 4297 of them.
FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1900-01-01", 17, 4297


def keyed_number(key: str, *parts: Column) -> Column:
    """A number from 0 to 2^56 that nobody can foretell without the key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substr(digest, F.lit(1), F.lit(14)), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: Column) -> Column:
    """Permutes the pairs (left, right) with 0 <= left < left_size and 0 <= right < right_size.

    Each round shifts one half by a keyed function of the other, which can be
    undone, so different pairs stay different. The halves swap after every
    round and ``ROUNDS`` is even, so both end in their own range.
    """
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     left_size.cast("long").alias("m"), right_size.cast("long").alias("n"))

    def turn(s: Column, i: Column) -> Column:
        shifted = F.pmod(s["a"] + F.pmod(keyed_number(key, kind, i, s["b"]), s["m"]), s["m"])
        return F.struct(s["b"].alias("a"), shifted.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str, kind: Column) -> Column:
    """Permutes strings of 2 to 36 digits among all strings of the same length."""
    n = F.length(digits)
    cut = F.floor(n / 2).cast("int")
    power = [F.rpad(F.lit("1"), k + 1, "0").cast("long") for k in (cut, n - cut)]
    out = feistel(F.substr(digits, F.lit(1), cut), F.substr(digits, cut + 1), *power, key, F.concat(kind, n.cast("string")))
    return F.concat(F.lpad(out["a"].cast("string"), cut, "0"), F.lpad(out["b"].cast("string"), n - cut, "0"))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, all other characters left in place."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, F.length(digits_of(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def card_pseudonym(value: Column, key: str) -> Column:
    """Keeps the first digit and sets the check digit anew."""
    digits = digits_of(value)
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                    permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, F.lit("card")))
    check = F.get(F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: valid_card(F.concat(body, d.cast("string")))), F.lit(0))
    return refilled(value, F.concat(body, check.cast("string")))


def phone_pseudonym(value: Column, key: str) -> Column:
    """Keeps the country code. It follows from the digits, so a number stays linked however it is spaced.

    Numbers without one are North American by their form, and linked to the same number with it.
    """
    digits = digits_of(value)
    short = F.regexp_extract(digits, SHORT_CODES, 0)
    code = F.when(~value.startswith("+"), "").when(short != "", short).otherwise(F.substr(digits, F.lit(1), F.lit(3)))
    rest = F.substr(digits, F.length(code) + 1)
    return refilled(value, F.concat(code, permuted_digits(rest, key, F.concat(F.lit("phone"), F.when(code == "", "1").otherwise(code)))))


def social_pseudonym(value: Column, key: str) -> Column:
    """Permutes the valid numbers: areas 001 to 899 but 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("long") for i in range(3))
    place = F.when(area > 666, area - 2).otherwise(area - 1)
    out = feistel(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, F.lit("social"))
    new = F.floor(out["a"] / 99) + 1
    return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in (
        (F.when(new > 665, new + 1).otherwise(new), 3), (out["a"] % 99 + 1, 2), (out["b"] + 1, 4))])


def address_pseudonym(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    half = F.lit(65536)
    out = feistel(F.get(part, F.lit(0)) * 256 + F.get(part, F.lit(1)), F.get(part, F.lit(2)) * 256 + F.get(part, F.lit(3)),
                  half, half, key, F.lit("address"))
    return F.concat_ws(".", *[x.cast("string") for x in (F.floor(out["a"] / 256), out["a"] % 256, F.floor(out["b"] / 256), out["b"] % 256)])


def date_layout(value: Column) -> Column:
    return (F.when(value.contains("-"), F.lit("yyyy-MM-dd")).when(value.contains("."), F.lit("dd.MM.yyyy"))
            .when(F.substr(value, F.lit(4), F.lit(2)) > "12", F.lit("MM/dd/yyyy")).otherwise(F.lit("dd/MM/yyyy")))


def parsed_date(value: Column) -> Column:
    """The date, or null unless it exists and lies in 1900 to 2099; 12/31/1999 counts as month first."""
    found = F.try_to_timestamp(value, date_layout(value)).cast("date")
    return F.when(F.year(found).between(1900, 2099), found)


def permuted_date(date: Column, key: str) -> Column:
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    out = feistel(F.floor(day / DAYS_RIGHT), day % DAYS_RIGHT, F.lit(DAYS_LEFT), F.lit(DAYS_RIGHT), key, F.lit("date"))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), (out["a"] * DAYS_RIGHT + out["b"]).cast("int"))


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date in the same layout.

    A date that can only be read month first is permuted on until the result
    can only be read so too: 3 in 5 days lie after the 12th.
    """
    date, layout = parsed_date(value), date_layout(value)
    month_first = F.aggregate(F.sequence(F.lit(1), F.lit(60)), permuted_date(date, key),
                              lambda d, _: F.when(F.day(d) > 12, d).otherwise(permuted_date(d, key)))
    return F.when(layout == "MM/dd/yyyy", F.date_format(month_first, "MM/dd/yyyy")).otherwise(
        F.call_function("date_format", permuted_date(date, key), layout))


def email_pseudonym(value: Column, key: str) -> Column:
    return F.concat(F.lit("user"), F.lpad(keyed_number(key, F.lit("email"), F.lower(value)).cast("string"), 17, "0"), F.lit("@example.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value, or null if it is not valid after all."""
    octets = F.transform(F.split(value, r"\."), lambda x: x.try_cast("int"))
    return (F.when(value.contains("@"), email_pseudonym(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), F.when(valid_card(digits_of(value)), card_pseudonym(value, key)))
            .when(value.rlike(f"^(?:{ADDRESS})$"),
                  F.when(F.forall(octets, lambda x: x.between(0, 255)), address_pseudonym(value, key)))
            .when(value.rlike(f"^(?:{SOCIAL})$"),
                  F.when(~value.rlike("^(?:000|666|9)|-00-|0000$"), social_pseudonym(value, key)))
            .when(value.rlike(f"^(?:{DATE})$"), F.when(parsed_date(value).isNotNull(), date_pseudonym(value, key)))
            .otherwise(phone_pseudonym(value, key)))


def pseudonymise(df: DataFrame, text: str, key: str, count: str | None = None) -> DataFrame:
    """Replaces the personal data in a text column; all other columns and rows stay as they are.

    ``key`` must stay secret, and the same key gives the same pseudonyms in
    every run. With ``count``, adds a column with the number of values
    replaced. A null text stays null with count 0.
    """
    own = F.col("row")[text]
    found = F.coalesce(F.regexp_extract_all(own, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    replaced = (df.select(F.struct("*").alias("row")).select("row", found.alias("found"))
                .select("row", "found", F.transform("found", lambda v: pseudonym(v, key)).alias("new")))
    between = F.split(own, ANY, -1)
    value = F.zip_with("found", "new", lambda old, new: F.coalesce(new, old))
    joined = F.array_join(F.zip_with(between, value, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    out = {text: F.when(F.size("found") == 0, own).otherwise(joined)}
    if count:
        out[count] = F.size(F.array_compact("new")).cast("long")
    return replaced.select(*[out.get(c, F.col("row")[c]).alias(c) for c in dict.fromkeys([*df.columns, *out])])


def secret_key(spark: SparkSession) -> str:
    """The key of ``KEY_SETTING``, or else one drawn at random on first use and kept in the session's storage.

    Whoever can read that storage can undo the pseudonyms, so set a key of your own where others can.
    """
    given = spark.conf.get(KEY_SETTING, None)
    if given:
        return given
    folder = job_folder(spark, "pseudonyms", "secret")

    def kept() -> str | None:
        return spark.read.schema("secret string").parquet(folder).agg(F.min("secret")).first()[0]

    if not store_exists(spark, folder) or kept() is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.mode("append").parquet(folder)
    return kept()


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values each had."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, "text", secret_key(spark), "n_replaced")


def private_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with personal data replaced and ``n_chars``, where present, counted anew."""
    out = pseudonymise(docs, "text", secret_key(spark))
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out

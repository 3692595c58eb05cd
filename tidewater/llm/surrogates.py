"""Replace personal data with keyed surrogates of the same kind.

Entities are found by pattern, and account and card numbers count only if
their check digits are right.  A surrogate is drawn from a keyed hash of
the entity, so the same entity gets the same surrogate everywhere, and
nobody without the key can redo the mapping.  It has the entity's format:
digits stay digits between the same separators, check digits are right, and
a name keeps its script and case.  Names go word by word and without their
title, so that "Dr Jane Smith", "Ms Jane Smith" and "Smith's" stay one person.
Whether a given name is a man's or a woman's follows from the titles
that stand before it in the whole table.

Two entities could draw the same surrogate.  The distinct entities of the
whole table are checked for that, and all but one of such a group draw
again until no two are equal.  Only those exceptions are joined back to the
documents; all other surrogates are computed in place.  Everything is made
of native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.expressions import let
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

_MALE = "Mr|Sir|Herr|Monsieur|Señor|Don|Господин|господин|г-н|Κύριος|κύριος"
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Doña|Госпожа|госпожа|г-жа|Κυρία|κυρία"
_NEUTRAL = "Dr|Prof|Mx"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|{_NEUTRAL})\.?"
# Common given names; before another capitalised word they make a name without a title.
# Names that are also ordinary words or places are left out.
MEN = ("Alexander Andrew Anthony Antonio Brian Carlos Charles Daniel David Dmitry Edward Eric Francisco George Giovanni Hans "
       "Henry Ivan James Jan Jason Jean Jeffrey John Jose José Joseph Juan Kevin Luis Mario Matthew Michael Mohammed Nicholas Patrick Paul "
       "Pedro Peter Pierre Richard Robert Ronald Sergey Stephen Steven Thomas Timothy Vladimir William Иван Сергей Дмитрий Γιώργος").split()
WOMEN = ("Alice Amanda Angela Anna Barbara Carmen Carol Catherine Deborah Donna Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid "
         "Jane Jennifer Jessica Julia Karen Katherine Laura Linda Lisa Margaret Maria María Marie Mary Michelle Natalia Nancy Olga Patricia "
         "Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan Анна Мария Елена Ольга Μαρία").split()
# Length of an account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}

# Blocks of scripts that put no spaces between words (Thai to Myanmar, Khmer,
# Chinese and Japanese), and all other letters and digits.
_UNSPACED = (r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u312F\u31A0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
             r"\x{20000}-\x{3FFFF}")
_SPACED = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]"
# An apostrophe or hyphen only joins letters, and a possessive 's isn't part of a name.
_NAME = rf"\p{{Lu}}(?:{_LETTER}|['’-](?={_LETTER})(?!s(?!{_LETTER})))+"
_INITIALS = r"(?:\p{Lu}\. ){0,2}"
# The part of an address before the @ ends where a script without spaces
# begins; only if it is in such a script itself, all that touches it belongs to it.
_ANY_LETTER = r"\p{L}\p{M}\p{N}"
_TOUCHING = rf"[{_UNSPACED}&&[{_ANY_LETTER}]][{_ANY_LETTER}._%+-]*+(?<=[{_UNSPACED}&&[{_ANY_LETTER}]])"
_LOCAL = (rf"(?:(?<![{_ANY_LETTER}])(?:[{_SPACED}._%+-]++(?:(?=@)|{_TOUCHING})|{_TOUCHING})"
          rf"|(?<=[{_UNSPACED}])[{_SPACED}._%+-]++)")

# Words before a number that make it a phone number, an IP address, or the number of a version.
_CALL = (r"(?<=(?iu:call|phone|mobile|cell|fax|tel|telefon|teléfono|téléphone|телефон|тел|τηλέφωνο|电话|電話|手机|携帯)"
         r"[.:]{0,1} {0,1})")
_HOST = r"(?<=(?iu:ip|address|host|server|адрес|服务器|地址) {0,1}:{0,1} {0,1})"
_VERSION = r"(?<!(?iu:version|release|build|firmware|update|ver|v|версия|版本)[.:]{0,1} {0,1})(?<![A-Za-z]/)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?![.]?\d)"

# In order of precedence; none begins or ends inside a longer word or number.
# Letters beyond ASCII can't continue a number or a domain, so these may touch them.
PATTERNS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "name": rf"(?<!{_SPACED})(?:{_TITLE} {_INITIALS}{_NAME}(?: {_NAME}){{0,2}}|(?:{'|'.join(MEN + WOMEN)}) {_INITIALS}{_NAME})(?!{_SPACED})",
    "iban": r"(?=[A-Z]{2}\d{2})(?:" + "|".join(rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                                            for length, countries in IBAN_LENGTHS.items()) + ")",
    "card": r"\d{4}[ -]?(?:\d{4}[ -]?\d{4}[ -]?\d{4}|\d{6}[ -]?\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (r"\+(?=(?:[ .()-]{0,2}\d){9,15}(?!\d))\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,12}(?:[ .-]\d{2,8}){0,4}"
              r"|\(\d{2,4}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}"
              rf"|{_CALL}(?:\d{{2,4}}[ -])?\d{{3}}[ -]?\d{{4}}"),
    # Four short numbers are an address only where the text says so.
    "ip": rf"{_VERSION}(?=[\d.]{{0,12}}\d{{3}}){_IP}|{_HOST}{_IP}",
}
# What an entity of each kind can begin with; a look at it saves the slower patterns.
_BEGINS = {"email": "", "name": r"(?=\p{Lu}|[гκ])", "iban": "(?=[A-Z])"}
_ANY = (r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(_BEGINS[kind] + p for kind, p in PATTERNS.items() if kind in _BEGINS)
        + r"|(?=[\d+(])(?:" + "|".join(p for kind, p in PATTERNS.items() if kind not in _BEGINS) + "))(?![A-Za-z0-9])")
# Consonants, vowels and the endings of men's and women's names.
_SOUNDS = {
    "Latin": ("bdfgklmnprstvz", "aeiou", "n", "na"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу", "н", "на"),
    "Greek": ("βγδζκλμνπρστφ", "αειου", "ν", "να"),
    "Armenian": ("բգդզկլմնպռստ", "աեիո", "ն", "նա"),
}
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"


def _kind(entity: Column) -> Column:
    """Which of the patterns found `entity`."""
    return (F.when(entity.contains("@"), "email").when(entity.rlike("^[A-Z]{2}[0-9]"), "iban").when(entity.rlike(r"^\p{L}"), "name")
            .when(entity.rlike(rf"^{_IP}$"), "ip").when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "national_id")
            .when(entity.rlike(r"^(?:\d[ -]?){15,16}$"), "card").otherwise("phone"))


def _plain(entity: Column) -> Column:
    return F.upper(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))


def _luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _remainder(account: Column) -> Column:
    """Remainder by 97 of an account number, its letters read as 10 to 35."""
    digit = lambda c: F.position(c, F.lit(_DIGITS + _LOWER.upper())) - 1
    return F.aggregate(F.regexp_extract_all(account, F.lit("."), 0), F.lit(0), lambda rest, c: (
        (rest * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97).cast("int"))


def _genuine(entity: Column) -> Column:
    """False for an account or card number with wrong check digits."""
    kind, plain = _kind(entity), _plain(entity)
    return (F.when(kind == "card", _luhn(plain))
            .when(kind == "iban", _remainder(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))) == 1).otherwise(True))


def _usual_form(name: Column) -> Column:
    """1 for a man's name in the list, -1 for a woman's, else 0."""
    return (F.when(name.isin([n.lower() for n in MEN]), 1).when(name.isin([n.lower() for n in WOMEN]), -1).otherwise(0))


def _units(entity: Column) -> Column:
    """What surrogates are drawn for: (kind, value, vote) of the entity, or of
    each word of a name.  Values don't depend on case or separators.  Titles
    and initials have no kind and stay.  A vote says that a given name stood
    after a man's (1) or a woman's title (-1)."""
    kind, words = _kind(entity), F.split(entity, " ")
    vote = F.when(entity.rlike(rf"^(?:{_MALE})\.? "), 1).when(entity.rlike(rf"^(?:{_FEMALE})\.? "), -1).otherwise(0)
    unit = lambda kind, value, vote: F.struct(kind.alias("kind"), value.alias("value"), vote.alias("vote"))
    name = F.transform(words, lambda w, k: unit(
        F.when(((k == 0) & w.rlike(f"^{_TITLE}$")) | w.endswith("."), "").when(k == F.size(words) - 1, "surname").otherwise("given"),
        F.lower(w), vote))
    value = F.when(kind.isin("email", "ip"), F.lower(entity)).otherwise(_plain(entity))
    return F.when(kind == "name", name).otherwise(F.array(unit(kind, value, F.lit(0))))


def _pick(seed: Column, k: Column | int, letters: str) -> Column:
    at = F.pmod(F.xxhash64(seed, F.lit(k) if isinstance(k, int) else k), F.lit(len(letters))).cast("int")
    return F.substring(F.lit(letters), at + 1, F.lit(1))


def _shaped(seed: Column, text: Column) -> Column:
    """`text` with each ASCII letter or digit drawn anew from its own class,
    and a small letter for each character beyond ASCII."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, k: F.when(c.rlike("[0-9]"), _pick(seed, k, _DIGITS))
                                    .when(c.rlike("[a-z]"), _pick(seed, k, _LOWER))
                                    .when(c.rlike("[A-Z]"), _pick(seed, k, _LOWER.upper()))
                                    .when(c.rlike(r"[^\x00-\x7F]"), _pick(seed, k, _LOWER)).otherwise(c)), "")


def _word(seed: Column, value: Column, form: Column, syllables: Column) -> Column:
    """An invented name in the script of `value`; given names end by gender."""

    def spoken(script: str) -> Column:
        consonants, vowels, man, woman = _SOUNDS[script]
        body = F.array_join(F.transform(F.sequence(F.lit(1), syllables), lambda k: F.concat(
            _pick(seed, k, consonants), _pick(seed, -k, vowels))), "")
        return F.concat(body, F.when(form == 1, man).when(form == -1, woman).otherwise(""))

    others = [script for script in _SOUNDS if script != "Latin"]
    return reduce(lambda name, script: F.when(value.rlike(rf"\p{{Is{script}}}"), spoken(script)).otherwise(name), others, spoken("Latin"))


def _draw(kind: Column, value: Column, form: Column, attempt: Column, key: str) -> Column:
    """Surrogate of a unit.  After some attempts most kinds get longer, because
    a short format has few values; IP addresses then leave the reserved range."""
    longer = F.greatest(attempt - 4, F.lit(0))

    def card(seed: Column) -> Column:
        body = _shaped(seed, F.substring(value, F.lit(1), F.length(value) - 1))
        return let(body, lambda b: F.get(F.filter(F.transform(F.array(*map(F.lit, _DIGITS)), lambda d: F.concat(b, d)), _luhn), F.lit(0)))

    def iban(seed: Column) -> Column:
        country = F.substring(value, 1, 2)
        return let(_shaped(seed, F.substring(value, 5, 99)), lambda b: F.concat(country, F.lpad(
            (98 - _remainder(F.concat(b, country, F.lit("00")))).cast("string"), 2, "0"), b))

    def drawn(seed: Column) -> Column:
        octet = lambda k, least, n: (least + F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(n))).cast("string")
        first = F.when(attempt < 8, octet(0, F.lit(240), 16)).otherwise(octet(0, F.lit(1), 223))
        return (F.when(kind == "email", F.concat(_shaped(seed, F.concat(
                    F.substring_index(value, "@", 1), F.repeat(F.lit("x"), longer))), F.lit("@example.org")))
                .when(kind == "ip", F.concat_ws(".", first, *(octet(k, F.lit(0), 256) for k in (1, 2, 3))))
                .when(kind == "iban", iban(seed)).when(kind == "card", card(seed))
                .when(kind.isin("given", "surname"), _word(seed, value, form, 3 + longer))
                .otherwise(_shaped(seed, F.concat(value, F.repeat(F.lit("0"), longer)))))

    return let(F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt), 256), drawn)


def _dress(entity: Column, surrogates: Column) -> Column:
    """Put surrogates into the format of `entity`; an empty one keeps its word."""
    name = F.array_join(F.zip_with(F.split(entity, " "), surrogates, lambda w, s: F.when(s == "", w).when(
        F.upper(w) == w, F.upper(s)).otherwise(F.initcap(s))), " ")
    drawn = F.get(surrogates, F.lit(0))
    filled = F.aggregate(F.split(entity, ""), F.struct(F.lit(0).alias("used"), F.lit("").alias("out")), lambda done, c: F.when(
        c.rlike(r"[\p{L}\p{N}]"), F.struct((done["used"] + 1).alias("used"), F.concat(
            done["out"], F.substring(drawn, done["used"] + 1, F.lit(1))).alias("out")))
        .otherwise(F.struct(done["used"].alias("used"), F.concat(done["out"], c).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(drawn, done["used"] + 1, F.length(drawn))))
    kind = _kind(entity)
    return F.when(kind == "name", name).when(kind.isin("email", "ip"), drawn).otherwise(filled)


_UNIT = "kind string, value string, form int, attempt int"


def _exceptions(spark: SparkSession, units: DataFrame, key: str) -> DataFrame:
    """(kind, value, form, attempt) of the units whose first surrogate another
    unit has, or whose titles say other than the list of names; with these
    no two units of a kind share a surrogate."""
    attempts = units.withColumn("attempt", F.lit(0))
    for _ in range(40):
        drawn = attempts.withColumn("drawn", _draw(*map(F.col, ("kind", "value", "form", "attempt")), key))
        taken = drawn.groupBy("kind", "drawn").agg(F.min("value").alias("owner"), F.count("*").alias("n")).where("n > 1")
        again = drawn.join(taken, ["kind", "drawn"]).where("value <> owner").select(
            "kind", "value", "form", (F.col("attempt") + 1).alias("attempt"))
        path = shared_dir(spark, "redrawn")
        again.write.parquet(path)
        again = spark.read.schema(_UNIT).parquet(path)
        if again.isEmpty():
            return attempts.where((F.col("attempt") > 0) | (F.col("form") != _usual_form(F.col("value"))))
        path = shared_dir(spark, "attempts")
        (attempts.join(again.select("kind", "value", F.col("attempt").alias("next")), ["kind", "value"], "left")
         .select("kind", "value", "form", F.coalesce("next", "attempt").alias("attempt")).write.parquet(path))
        attempts = spark.read.schema(_UNIT).parquet(path)
    raise RuntimeError("surrogates still collide after 40 draws")


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, names of people, account, card, phone and
    identity numbers and IP addresses in ``text``.

    docs: any columns, among them ``text``; all come back, with ``text``
    rewritten and ``n_replaced`` added (replacing a column of that name).
    key: the secret that the mapping depends on.

    Names are found after a title, or where a common given name stands before
    a capitalised word.  Short numbers count only after a word such as
    "call" or "server".

    Defined cases: a null text stays null and an empty one empty, with no
    replacement.  Text outside the entities is kept as it is.  Repeated rows
    get equal texts.  Addresses become reserved ones (example.org, 240/4).
    """
    spark = docs.sparkSession
    none = F.expr("CAST(array() AS array<string>)")
    # The input's columns stay together, so none clashes with those added here.
    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text")).select(
        "document", "text", F.xxhash64("text").alias("row"), F.coalesce(F.regexp_extract_all("text", F.lit(_ANY), 0), none).alias("found"))
    entities_path = shared_dir(spark, "entities")
    (rows.select("row", F.explode(F.array_distinct("found")).alias("entity")).distinct().where(_genuine(F.col("entity")))
     .select("row", F.explode(_units(F.col("entity"))).alias("unit")).select("row", "unit.*").where("kind <> ''").write.parquet(entities_path))
    entities = spark.read.schema("row long, kind string, value string, vote int").parquet(entities_path)
    votes = F.signum(F.sum("vote")).cast("int")
    form = F.when(F.col("kind") != "given", 0).when(votes == 0, _usual_form(F.col("value"))).otherwise(votes)
    units = entities.groupBy("kind", "value").agg(form.alias("form"))
    # Texts with equal hashes share a map, which only holds more entries then.
    name = F.concat_ws(":", "kind", "value")
    path = shared_dir(spark, "exceptions")
    (entities.join(_exceptions(spark, units, key), ["kind", "value"])
     .select("row", F.struct(name.alias("name"), F.struct("form", "attempt").alias("draw")).alias("entry"))
     .groupBy("row").agg(F.map_from_entries(F.collect_set("entry")).alias("draws")).write.parquet(path))
    exceptions = spark.read.schema("row long, draws map<string, struct<form: int, attempt: int>>").parquet(path)

    def surrogate(unit: Column) -> Column:
        kind, value = unit["kind"], unit["value"]
        usual = F.struct(F.when(kind == "given", _usual_form(value)).otherwise(0).alias("form"), F.lit(0).alias("attempt"))
        drawn = let(F.coalesce(F.element_at("draws", F.concat_ws(":", kind, value)), usual),
                    lambda draw: _draw(kind, value, draw["form"], draw["attempt"], key))
        return F.when(kind == "", "").otherwise(drawn)

    replaced = lambda e: F.when(_genuine(e), let(F.transform(_units(e), surrogate), lambda s: _dress(e, s))).otherwise(e)
    whole = let(F.split("text", _ANY, -1), lambda parts: F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(
        F.col("found"), lambda e, k: F.concat(replaced(e), F.get(parts, k + 1))), "")))
    new = {"text": F.when(F.size("found") > 0, whole).otherwise(F.col("text")), "n_replaced": F.size(F.filter("found", _genuine))}
    columns = [c for c in docs.columns if c != "n_replaced"] + ["n_replaced"]
    return rows.join(exceptions, "row", "left").select(
        *(new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in columns))


def private_documents(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """The documents table with personal data replaced."""
    return replace_private(read_table(spark, data_dir, "documents"), key)

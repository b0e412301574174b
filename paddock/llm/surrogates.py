r"""Replacement of personal data by made-up values of the same kind.

Every distinct entity gets one surrogate, derived from a secret key, so the same
person or address reads the same wherever it occurs.  Surrogates keep type and
format: digits stay digits, letters keep their case, a card keeps its length and a
valid check digit, a phone number its country code, a name its script, its title and its gender.  Surrogates
that coincide with each other or with a real value are drawn again, so distinct
entities stay distinct.  All steps are DataFrame operations.

First and family names are entities of their own: "Mrs Anna Berg" and "Mr Berg"
keep a family name in common.  A name that a text introduces with a title is
replaced in that text without the title as well, whole or in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.store import stored

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
OTHER_TITLES = "Dr|Prof"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What each kind of entity looks like.  Where two match at one place, the first counts.
PATTERNS = {
    "name": rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "long address": r"(?<![\w:])(?=[A-Fa-f:]*+\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z]{4})?(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{32,128}(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)"
             r"|(?<![\w.+-])(?:\d{3}(?<mark>[.-])\d{3}\k<mark>\d{4}|0\d{2,4}[ /]\d{6,8})(?![\w-])",
    "card": r"(?<![\w+])[2-6](?:[ -]?\d){12,18}(?!\w)",
}
# No entity starts inside a word, which rules out most places at once.
ANY_ENTITY = r"(?<![\w.%+-])(?:" + "|".join(f"(?:{pattern})" for pattern in PATTERNS.values()) + ")"
FEMALE_NAMES = ["Alma", "Berta", "Clara", "Dora", "Elena", "Frida", "Greta", "Helga", "Irma", "Julia"]
MALE_NAMES = ["Anton", "Bruno", "Carlo", "David", "Emil", "Felix", "Gustav", "Hugo", "Ivan", "Jonas"]
FEMALE_CYRILLIC_NAMES = ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Лидия", "Мария"]
MALE_CYRILLIC_NAMES = ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим"]
SYLLABLES = ["ba", "den", "fi", "gor", "hal", "ke", "lin", "mo", "nas", "per", "ril", "sto", "tal", "ven", "wil", "zu"]
CYRILLIC_SYLLABLES = ["ба", "ден", "фи", "гор", "хал", "ке", "лин", "мо", "нас", "пер", "рил", "сто", "тал", "вен", "вил", "зу"]


def holds_entity(text: Column) -> Column:
    """Whether a text has an entity; most texts are told by their characters or titles alone."""
    may = text.rlike("[0-9@]")
    for title in f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}".split("|"):
        may |= text.contains(title + " ") | text.contains(title + ". ")
    return F.coalesce(F.when(may, text.rlike(ANY_ENTITY)), F.lit(False))


def kind_of(value: Column) -> Column:
    """The kind of entity that a matched value is."""
    return F.coalesce(*(F.when(value.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()), F.lit("card"))


def is_entity(value: Column) -> Column:
    """Whether a matched value is personal data: numbers shaped like a card but with a wrong check digit are not."""
    return ~value.rlike(f"^(?:{PATTERNS['card']})$") | F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))


def drawn(digest: Column, place: Column | int, count: int) -> Column:
    """A number below ``count`` read from four hexadecimal digits of the digest."""
    start = (F.lit(place) * 4) % 128 + 1
    return F.conv(F.substr(digest, start, F.lit(4)), 16, 10).cast("int") % count


def chosen(values: list[str], digest: Column, place: Column | int) -> Column:
    return F.array(*map(F.lit, values))[drawn(digest, place, len(values))]


def reshaped(value: Column, digest: Column) -> Column:
    """Each digit and letter replaced by another of its sort, everything else kept."""
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    return F.array_join(F.transform(characters, lambda c, at: F.when(c.rlike("[0-9]"), drawn(digest, at, 10).cast("string"))
                                    .when(c.rlike("[a-z]"), F.char(drawn(digest, at, 26) + 97))
                                    .when(c.rlike("[A-Z]"), F.char(drawn(digest, at, 26) + 65)).otherwise(c)), "")


def card_number(core: Column, digest: Column) -> Column:
    """Another card number of the same network and layout, with the check digit that it needs."""
    front = F.concat(F.substr(core, F.lit(1), F.lit(1)), reshaped(F.substr(core, F.lit(2), F.length(core) - 2), digest))
    # Bound to a name in Spark, too, so that it is drawn once and not for each digit tried.
    return F.transform(F.array(front), lambda drawn_front: F.concat(drawn_front, F.filter(
        F.array(*map(F.lit, "0123456789")), lambda last: F.call_function(
            "luhn_check", F.concat(F.regexp_replace(drawn_front, "[ -]", ""), last)))[0]))[0]


def surrogate(kind: Column, core: Column, female: Column, digest: Column, attempt: Column) -> Column:
    """A value of the same kind and format; later attempts have longer names and addresses to choose from."""
    def drawn_syllables(syllables: list[str], count: Column) -> Column:
        places = F.slice(F.sequence(F.lit(1), count + 1), F.lit(1), count)
        return F.array_join(F.transform(places, lambda at: chosen(syllables, digest, at)), "")

    def person(women: list[str], men: list[str], syllables: list[str]) -> Column:
        first = F.when(female, chosen(women, digest, 0)).otherwise(chosen(men, digest, 0))
        return F.initcap(F.when(kind == "first name", F.concat(drawn_syllables(syllables, attempt), first))
                         .otherwise(drawn_syllables(syllables, attempt + 3)))

    country = F.regexp_extract(core, r"^\+\d{1,3}(?=[ .(-])", 0)
    hexadecimal = F.array_join(F.transform(F.sequence(F.lit(1), F.length(core)), lambda at: F.substr(
        digest, (at - 1) % 128 + 1, F.lit(1))), "")
    return (F.when(kind.endswith("name"), F.when(core.rlike(r"\p{IsCyrillic}"), person(
                FEMALE_CYRILLIC_NAMES, MALE_CYRILLIC_NAMES, CYRILLIC_SYLLABLES))
            .otherwise(person(FEMALE_NAMES, MALE_NAMES, SYLLABLES)))
            .when(kind == "email", F.concat(
                reshaped(F.substring_index(core, "@", 1), digest), drawn_syllables(SYLLABLES, attempt), F.lit("@"), reshaped(
                F.regexp_extract(core, r"@([^.]+)", 1), F.reverse(digest)), F.lit(".example")))
            .when(kind == "address", F.concat_ws(".", *(drawn(digest, place, 254) + 1 for place in range(4))))
            .when(kind == "long address", F.array_join(F.transform(F.split(core, ""), lambda c, at: F.when(
                c.rlike("[0-9A-Fa-f]"), F.substr(digest, at % 64 + 1, F.lit(1))).otherwise(c)), ""))
            .when(kind == "account", F.concat(F.substr(core, F.lit(1), F.lit(2)), reshaped(F.substr(core, F.lit(3)), digest)))
            .when(kind == "secret", hexadecimal)
            .when(kind == "phone", F.concat(country, reshaped(F.substr(core, F.length(country) + 1), digest)))
            .otherwise(card_number(core, digest)))


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(value, surrogate)`` for distinct entity values; distinct entities get distinct surrogates.

    A secret in capitals is the same entity as in small letters, and so is its surrogate.
    """
    is_name = F.col("kind") == "name"
    title = F.when(is_name, F.regexp_extract("value", r"^\S+ ", 0)).otherwise("")
    cores = (F.when(is_name, F.split(F.expr("substr(value, length(title) + 1)"), " "))
             .when(F.col("kind") == "secret", F.array(F.lower("value"))).otherwise(F.array("value")))
    last = F.col("place") == F.size("cores") - 1
    entities = (values.withColumn("kind", kind_of(F.col("value"))).withColumn("title", title).withColumn("cores", cores)
                .select("*", F.posexplode("cores").alias("place", "core"))
                .withColumn("female", is_name & ~last & F.col("title").rlike(f"^(?:{FEMALE_TITLES})\\b"))
                .withColumn("kind", F.when(is_name, F.when(last, "family name").otherwise("first name")).otherwise(F.col("kind")))
                .drop("cores").withColumn("attempt", F.lit(0)))
    seed = F.concat_ws("\n", F.lit(key), "kind", "core", F.col("female").cast("string"), F.col("attempt").cast("string"))
    digest = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("\n")), 256))
    same = ["kind", "core", "female"]
    drawn_before = entities
    while True:
        table = stored(drawn_before.withColumn("digest", digest).withColumn("surrogate", surrogate(
            F.col("kind"), F.col("core"), F.col("female"), F.col("digest"), F.col("attempt"))), "surrogates")
        distinct = table.select(*same, "surrogate", "attempt").distinct()
        order = Window.partitionBy("surrogate").orderBy("attempt", *same)
        real = table.select(F.col("core").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        again = (distinct.withColumn("place", F.row_number().over(order)).join(real, "surrogate", "left")
                 .where("place > 1 or real").select(*same, F.lit(1).alias("more")))
        if again.isEmpty():
            capitals = (F.col("kind") == "secret") & F.col("value").rlike("^[0-9]*[A-F][0-9A-F]*$")
            drawn_part = F.when(capitals, F.upper("surrogate")).otherwise(F.col("surrogate"))
            parts = F.array_sort(F.collect_list(F.struct("place", drawn_part.alias("part"))))
            return table.groupBy("value", "title").agg(parts.alias("parts")).select(
                "value", F.concat("title", F.array_join("parts.part", " ")).alias("surrogate"))
        drawn_before = (table.drop("digest", "surrogate").join(again, same, "left")
                        .withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0))).drop("more"))


def with_parts_of_names(known: DataFrame) -> DataFrame:
    """``known`` with ``name``, and a row for each first and family name that a text introduces with a title.

    A word that is a family name anywhere in a text counts as one throughout it.
    """
    old, new = F.split("value", " "), F.split("surrogate", " ")
    parts = F.transform(F.sequence(F.lit(1), F.size(old) - 1), lambda at: F.struct(
        old[at].alias("value"), new[at].alias("surrogate"), F.when(at == F.size(old) - 1, 1).otherwise(2).alias("rank")))
    whole = F.array(F.struct("value", "surrogate", F.lit(0).alias("rank")))
    best = F.min(F.struct("part.rank", "part.surrogate"))
    return (known.select("_text_key", F.explode(F.when(kind_of(F.col("value")) == "name", F.concat(whole, parts)).otherwise(whole))
                         .alias("part")).groupBy("_text_key", "part.value").agg(best.alias("best"))
            .select("_text_key", "value", "best.surrogate", F.when(F.col("best.rank") > 0, F.col("value")).alias("name")))


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every detected entity replaced, and ``n_replaced``, their number in each row.

    A null text stays null with 0 replaced; a text without entities stays as it
    is.  Equal texts get equal replacements, in every run with the same ``key``.
    A column named n_replaced is overwritten; all others are kept.
    """
    text = F.col(text_column)
    rows = docs.drop("n_replaced")
    holds = holds_entity(text)
    found = stored(rows.where(holds).select(F.sha2(text, 256).alias("_text_key"), F.filter(F.array_distinct(
        F.regexp_extract_all(text, F.lit(ANY_ENTITY), 0)), is_entity).alias("values")).distinct(), "entities")
    mentions = found.select("_text_key", F.explode("values").alias("value"))
    drawn_values = draw_surrogates(mentions.select("value").distinct(), key)
    known = (with_parts_of_names(mentions.join(drawn_values, "value")).groupBy("_text_key")
             .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates"),
                  F.array_join(F.collect_list("name"), "|").alias("_names")))
    # The text between entities, and the entities' surrogates, in turn.
    name = F.concat(F.lit("(?:"), "_names", F.lit(r")(?!\p{L})"))
    entity = F.when(F.coalesce("_names", F.lit("")) == "", ANY_ENTITY).otherwise(
        F.concat(F.lit(ANY_ENTITY + r"|(?<!\p{L})"), name, F.lit("(?: "), name, F.lit(")?")))
    replaced = (rows.where(holds).withColumn("_text_key", F.sha2(text, 256)).join(known, "_text_key", "left")
                .withColumn("_entity", entity)
                .withColumns({"_between": F.split(text, F.col("_entity"), -1),
                              "_met": F.regexp_extract_all(text, F.col("_entity"), F.lit(0))})
                .withColumns({text_column: F.array_join(F.zip_with("_between", "_met", lambda part, value: F.concat(
                    part, F.coalesce(F.when(~is_entity(value), value), F.col("_surrogates")[value], F.array_join(F.transform(
                        F.split(value, " "), lambda word: F.col("_surrogates")[word]), " "), F.lit("")))), ""),
                    "n_replaced": F.size(F.filter("_met", is_entity))}))
    untouched = rows.where(~holds).withColumn("n_replaced", F.lit(0))
    return untouched.unionByName(replaced.select(untouched.columns))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` with personal data replaced.

    The key comes from the setting ``spark.paddock.surrogateKey``; without it,
    replacements are consistent but anyone with this code could repeat them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get("spark.paddock.surrogateKey", "paddock"))

"""Replacement of personal data by surrogates of the same kind and format.

Patterns find e-mail addresses, phone, card and bank account numbers, network
addresses, access tokens and names after a title. Each distinct entity gets a
surrogate derived from it with a secret key: digits for digits, letters of the
same script for letters, a name of the same gender for a name. Surrogates are
checked against each other and against all entities found, and drawn again
where they clash, so that different entities stay different, and one entity has
one surrogate wherever it occurs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import keep
from homelake.sources.tables import read_table

#: Up to four capitalised words or initials, with particles such as "van der" between them.
NAME = r"(?:(?:\p{Lu}\.|(?:van|von|der|den|de|del|la|di|da|bin|al)) ){0,3}\p{Lu}[\p{L}\p{M}'’-]+"
NAME = rf"{NAME}(?: {NAME}){{0,3}}"
#: Kinds of entity and their patterns, the more telling ones first.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "address6": r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*::)(?:[0-9A-Fa-f]{0,4}:){2,7}(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{0,4}))(?![\w:])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)",
    "international": r"(?<![\w+])\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\w)",
    "national": r"(?<![\w+.,/=#-])(?:0\d{9,10}|[2-9]\d{9})(?!\w|[.,-]\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)\d{4}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]?\d{6}[ -]?\d{4,5})(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "token": r"(?<!\w)(?:[0-9a-fA-F]{32,128}|(?:sk|pk|ghp|gho|xox[bp]|AKIA)[-_]?[A-Za-z0-9_-]{16,128})(?!\w)",
    "woman": rf"(?<![\p{{L}}\p{{N}}_])(?:Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|[Гг]оспож(?:ой|[аиеу])|[Гг]-ж(?:ой|[аиеу])|[Κκ]υρία|κα)\.? {NAME}",
    "man": rf"(?<![\p{{L}}\p{{N}}_])(?:Mr|Mister|Herr|Monsieur|Señor|Sr|[Гг]осподин(?:ом|[ауе])?|[Гг]-н(?:ом|[ауе])?|[Κκ]ύριος?|κ)\.? {NAME}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Surrogate names by gender and script.
NAMES = {
    ("woman", "Latin"): "Anna Clara Diana Elena Flora Greta Helena Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia".split(),
    ("man", "Latin"): "Adam Bruno Carl David Emil Felix Gustav Hugo Ivan Jakob Leon Martin Oscar Paul Robert Simon".split(),
    ("woman", "Cyrillic"): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария".split(),
    ("man", "Cyrillic"): "Антон Борис Виктор Глеб Денис Иван Павел Сергей".split(),
    ("woman", "Greek"): "Άννα Ελένη Ειρήνη Ζωή Κατερίνα Μαρία Σοφία Χριστίνα".split(),
    ("man", "Greek"): "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Παύλος Πέτρος Σταύρος".split(),
}
#: Sixteen lower-case letters of each script, one for each hexadecimal digit;
#: letters of all other scripts become Latin ones.
LETTERS = {"Cyrillic": "абвгдежзиклмнопр", "Greek": "αβγδεζηθικλμνξοπ", "Latin": "abcdefghijklmnop"}
HEX = "0123456789abcdef"


def _kind(value: Column) -> Column:
    kinds = [F.when(value.rlike(f"^(?:{p})$"), name) for name, p in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("card"))


def _entity(kind: Column, value: Column) -> Column:
    """What ``value`` names: case does not count, nor how a title is written."""
    return F.when(kind.isin("woman", "man"), F.concat(kind, F.lower(F.regexp_extract(value, r"^\S+( .*)$", 1)))).otherwise(F.lower(value))


def _masked(value: Column, stream: Column, hexadecimal: Column) -> Column:
    """``value`` with each digit and letter replaced by the next one that
    ``stream`` (hexadecimal digits) gives; all other characters stay."""

    def step(done: Column, c: Column) -> Column:
        own = F.substring(stream, F.pmod(done["n"], F.lit(128)) + 1, F.lit(1))
        letter = F.coalesce(*[F.when(c.rlike(rf"\p{{Is{s}}}"), F.translate(own, HEX, x)) for s, x in LETTERS.items()], F.translate(own, HEX, LETTERS["Latin"]))
        letter = F.when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)
        new = F.when(hexadecimal & c.rlike("[0-9a-f]"), own).when(c.rlike(r"\p{N}"), F.translate(own, HEX, "0123456789012345")).when(c.rlike(r"\p{L}"), letter).otherwise(c)
        return F.struct(F.concat(done["text"], new).alias("text"), (done["n"] + c.rlike(r"[\p{L}\p{N}]").cast("int")).alias("n"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), step)["text"]


def _surrogate(kind: Column, value: Column, entity: Column, draw: Column, key: str) -> Column:
    """The surrogate for the ``draw``-th attempt; later attempts have more room."""
    stream = F.sha2(F.concat_ws("\n", F.lit(key), draw.cast("string"), entity), 512)
    at = lambda i: F.conv(F.substring(stream, i, 2), 16, 10).cast("int")
    more = F.when(draw >= 4, F.translate(F.substring(stream, 100, draw), HEX, "0123456789012345")).otherwise("")
    local = F.concat(_masked(F.regexp_extract(value, "^[^@]*", 0), stream, F.lit(False)), more)
    domain = F.element_at(F.array(*map(F.lit, ["example.com", "example.net", "example.org"])), at(1) % 3 + 1)
    title = F.regexp_extract(value, r"^\S+ ", 0)
    # A name for each word of the original; later attempts add more to the last one.
    words = F.size(F.split(value, " ")) - 1
    name = lambda i, names: F.element_at(F.array(*map(F.lit, names)), F.conv(F.substring(stream, 2 * i + 1, F.lit(2)), 16, 10).cast("int") % len(names) + 1)
    named = [
        F.when((kind == gender) & value.rlike(rf" \p{{Is{script}}}"), F.concat(
            title, F.array_join(F.transform(F.sequence(F.lit(1), words), lambda i: name(i - 1, names)), " "),
            F.array_join(F.transform(F.sequence(F.lit(0), F.least(draw, F.lit(40))), lambda i: F.when(i > 0, name(words + i - 1, names)).otherwise("")), "-")))
        for (gender, script), names in NAMES.items()
    ]
    code = F.when(kind.isin("phone", "international"), F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)).otherwise("")
    return F.coalesce(
        F.when(kind == "email", F.concat(local, F.lit("@"), domain)),
        F.when(kind == "address", F.concat_ws(".", F.lit("10"), at(1), at(3), at(5))),
        F.when(kind == "address6", F.concat(F.lit("fd00"), F.regexp_replace(F.substring(stream, 1, 28), "(.{4})", ":$1"))),
        *named,
        F.concat(code, _masked(F.substr(value, F.length(code) + 1), stream, (kind == "token") & value.rlike("^[0-9a-f]+$")), more),
    )


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for the distinct ``value`` of ``entities``."""
    kinds = entities.select("value").distinct().withColumn("kind", _kind(F.col("value")))
    left = keep(kinds.withColumn("entity", _entity(F.col("kind"), F.col("value"))), "entities")
    originals = left.select(F.col("entity").alias("drawn")).distinct()
    done, draw = None, 0
    while True:
        tried = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("entity"), F.lit(draw), key)).withColumn("drawn", _entity(F.col("kind"), F.col("surrogate")))
        used = originals if done is None else originals.unionByName(done.select("drawn"))
        free = tried.join(used.distinct(), "drawn", "left_anti")
        winners = free.groupBy("drawn").agg(F.min("entity").alias("entity"))
        won = keep(free.join(winners, ["drawn", "entity"]).select("value", "surrogate", "drawn"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = keep(left.join(won.select("value"), "value", "left_anti"), "entities")
        draw += 1
        if left.isEmpty():
            return done.select("value", "surrogate")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of personal data, and ``entities_replaced``.

    ``key`` is the secret that surrogates depend on; the same key gives the
    same surrogates again as long as no two of them clash.

    Null and empty texts stay as they are. Null ids and repeated rows are
    allowed: equal rows get equal texts. Other columns pass through; an empty
    table gives an empty result.
    """
    marks = {"_k1": F.xxhash64(F.col(id_col), F.col(text_col)), "_k2": F.xxhash64(F.col(text_col), F.lit(1), F.col(id_col))}
    source = docs.withColumns(marks)
    found = source.select("_k1", "_k2", F.regexp_extract_all(F.col(text_col), F.lit(ANY), F.lit(0)).alias("values"))
    entities = keep(found.select("_k1", "_k2", F.posexplode("values").alias("at", "value")).distinct(), "entity-places")
    named = entities.join(_surrogates(entities, key), "value")
    of_text = named.groupBy("_k1", "_k2").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("_new"))

    # What lies between the entities, each piece but the last followed by a surrogate.
    pieces = F.split(F.col(text_col), ANY, -1)
    replaced = F.array_join(F.zip_with(pieces, F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.col("_new").isNull(), F.col(text_col)).otherwise(replaced)
    others = [F.col(c) if c != text_col else text.alias(c) for c in docs.columns]
    return source.join(of_text, ["_k1", "_k2"], "left").select(*others, F.coalesce(F.size("_new"), F.lit(0)).alias("entities_replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "homelake") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key)

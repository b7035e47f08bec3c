"""Replace personal data in documents by made-up values of the same kind.

Each detected entity gets a surrogate derived from a secret key: the same
entity gets the same one everywhere, so references stay intact. Surrogates keep
type, format, script and, for persons, gender. They are compared across the
whole corpus, and where two entities drew the same one, or one that really
occurs, all but one draw again. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.session import cut_lineage

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Words with a capital that often follow a name and are hardly ever one.
NO_NAMES = """Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March July September October
November December Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag""".split()
#: Names that are also common words: by themselves they stand for a person only right after a title.
ALSO_WORDS = [*NO_NAMES, *"Will May Mark Bill April June August Summer Winter Faith Grace Hope Joy Rose Mai Juni Juli".split()]
#: One name; the s of a possessive is not part of it.
_WORD = rf"(?!(?:{'|'.join(NO_NAMES)})(?!\p{{L}}))" r"\p{Lu}(?:\p{L}+(?:['’-]\p{L}{2,})*|(?:['’-]\p{L}{2,})+)"
#: Initials and given names, then a surname.
_NAME = rf"(?:\p{{Lu}}(?:\. ?| )|{_WORD} )*{_WORD}"
#: What counts as personal data, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"""(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*["']?)(?=[^\s"']*[\p{L}\d])[^\s"']{8,}""",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "social_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "woman": rf"\b(?:Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Г-жа|Κυρία)\b\.? {_NAME}",
    "man": rf"\b(?:Mr|Sir|Monsieur|Herr|Señor|Sr|Г-н|Κύριος)\b\.? {_NAME}",
}
ANY = "|".join(PATTERNS.values())
#: The part of an entity that stays: it names the kind, not the person.
KEPT = {
    "secret": r"""^(?i:[a-z_]+\s*[=:]\s*["']?)""",
    "access_key": r"^.{4}",
    "woman": r"^\S+ ",
    "man": r"^\S+ ",
}
#: First names to draw from, by gender and script.
FIRST_NAMES = {
    ("woman", "Latin"): "Ada Bella Clara Dora Elena Flora Greta Hanna Irma Julia Karla Lena Mara Nora Olga Petra".split(),
    ("man", "Latin"): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Kurt Leon Marco Nils Oskar Paul".split(),
    ("woman", "Cyrillic"): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария Нина Ольга Полина Раиса Софья Тамара Ульяна Юлия".split(),
    ("man", "Cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Тимур".split(),
    ("woman", "Greek"): "Άννα Βάσω Δήμητρα Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κλειώ Λυδία Μαρία Νίκη Ξένια Όλγα Σοφία Χλόη".split(),
    ("man", "Greek"): "Άρης Βασίλης Γιώργος Δημήτρης Ερμής Ηλίας Θάνος Ιάσων Κώστας Λουκάς Μάριος Νίκος Πέτρος Σπύρος Τάσος Φώτης".split(),
}
#: Syllables that surnames are built from.
SYLLABLES = {
    "Latin": "ba be di do fa ga ho ka la le mi no ra ri so ta".split(),
    "Cyrillic": "ба бе ди до фа га хо ка ла ле ми но ра ри со та".split(),
    "Greek": "βα βε δι δο φα γα χο κα λα λε μι νο ρα ρι σο τα".split(),
}
PERSONS = ("woman", "man")
SURNAME = "surname"
#: What stands between the parts of a name.
BETWEEN_NAMES = "[ .]+"


def kind_of(entity: Column) -> Column:
    """The kind of a string that one of the patterns found."""
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return F.coalesce(out, F.lit("other"))


def split_entity(kind: Column, entity: Column) -> tuple[Column, Column]:
    """(part that stays, private part)."""
    kept = F.lit("")
    for name, pattern in KEPT.items():
        kept = F.when(kind == name, F.regexp_extract(entity, pattern, 0)).otherwise(kept)
    return kept, F.substr(entity, F.length(kept) + 1)


def identity(kind: Column, private: Column) -> Column:
    """One spelling for all ways to write an entity: digits of numbers, lower case of names and mail."""
    return (F.when(kind.isin("card", "phone", "social_number"),
                   F.right(F.regexp_replace(private, r"\D", ""), F.when(kind == "phone", 10).otherwise(16)))
            .when(kind.isin(*PERSONS), F.regexp_replace(F.lower(private), BETWEEN_NAMES, " "))
            .when(kind == "email", F.lower(private))
            .when(kind == "account", F.replace(private, F.lit(" "), F.lit("")))
            .otherwise(private))


def _draw(digest: Column, at: Column, choices: int) -> Column:
    """The at-th number below ``choices`` from a digest in hexadecimal."""
    pair = F.substr(digest, (at % 64) * 2 + 1, F.lit(2))
    return (F.conv(pair, 16, 10).cast("int") % choices).cast("int")


def surrogate(kind: Column, same: Column, draw: Column, key: str) -> Column:
    """The made-up value for an entity's identity, in the spelling that ``identity`` gives.

    Of persons it takes the parts that ``name_parts`` gives.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, same, draw.cast("string")), 512)
    letters, hexadecimal = F.lit("abcdefghijklmnopqrstuvwxyz"), same.rlike("^[0-9a-f]+$")
    ends = F.when(kind == "email", F.length(F.regexp_extract(same, r"\.[\w-]+$", 0))).otherwise(0)  # the top-level domain stays

    def character(c: Column, i: Column) -> Column:
        letter = F.substr(letters, F.when(hexadecimal, _draw(digest, i, 6)).otherwise(_draw(digest, i, 26)) + 1, F.lit(1))
        digit = F.when(i == 0, _draw(digest, i, 8) + 2).otherwise(_draw(digest, i, 10)).cast("string")
        return (F.when((i >= F.length(same) - ends) | ((kind == "account") & (i < 2)), c)
                .when(c.rlike("[0-9]"), digit).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter))
                .when(c.rlike(r"\p{L}"), letter).otherwise(c))

    # What few letters and digits tell apart gets more of them after some draws, so the values can't run out.
    more = F.when(kind.isin("secret", "email"), F.substr(digest, F.lit(1), F.greatest(draw - 4, F.lit(0)))).otherwise("")
    plain = F.concat(more, F.array_join(F.transform(F.split(same, ""), character), ""))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(digest, i, 223) + 1).cast("string")), ".")
    script = F.when(same.rlike(r"\p{IsCyrillic}"), "Cyrillic").when(same.rlike(r"\p{IsGreek}"), "Greek").otherwise("Latin")
    given, surname = F.lit(""), F.lit("")
    # Each further draw adds a name or a syllable, so there are always enough.
    initial = F.length(F.substring_index(same, " ", -1)) == 1
    for (gender, written), names in FIRST_NAMES.items():
        name = lambda i: F.element_at(F.array(*map(F.lit, names)), _draw(digest, i, len(names)) + 1)
        chosen = F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda i: F.when(initial, F.left(name(i), F.lit(1))).otherwise(name(i))), "-")
        given = F.when((kind == gender) & (script == written), chosen).otherwise(given)
    for written, parts in SYLLABLES.items():
        built = F.array_join(F.transform(F.sequence(F.lit(0), draw + 3), lambda i: F.element_at(
            F.array(*map(F.lit, parts)), _draw(digest, i, len(parts)) + 1)), "")
        surname = F.when(script == written, built).otherwise(surname)
    # Given names need to differ among people of one surname only.
    given = F.concat(F.substring_index(same, " ", 1), F.lit(" "), given)
    return (F.when(kind.isin(*PERSONS), given).when(kind == SURNAME, surname)
            .when(kind == "address", octets).otherwise(plain))


def in_case_of(old: Column, new: Column) -> Column:
    """``new`` in capitals if ``old``, which is more than an initial, is."""
    return F.when((F.length(old) > 1) & (old == F.upper(old)), F.upper(new)).otherwise(new)


def spelled(kind: Column, private: Column, made: Column) -> Column:
    """A surrogate in the format of one occurrence: between its own separators, after its own country code."""
    symbol = r"[^0-9A-Za-z]"
    skipped = F.greatest(F.length(F.regexp_replace(private, symbol, "")) - F.length(made), F.lit(0))

    def character(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substr(private, F.lit(1), i + 1), symbol, "")) - skipped
        return F.when(c.rlike(symbol) | (at < 1), c).otherwise(F.substr(made, at, F.lit(1)))

    filled = F.array_join(F.transform(F.split(private, ""), character), "")
    signs = F.concat(F.regexp_extract_all(private, F.lit(BETWEEN_NAMES), F.lit(0)), F.array(F.lit("")))
    parts = F.zip_with(F.split(private, BETWEEN_NAMES), F.split(made, " "), in_case_of)
    name = F.array_join(F.zip_with(parts, signs, lambda part, sign: F.concat(part, sign)), "")
    return F.when(kind.isin("card", "phone", "social_number", "account"), filled).when(kind.isin(*PERSONS), name).otherwise(made)


def replace_mentions(text: Column, names: Column) -> Column:
    """Struct (text, n): ``text`` with each of ``names`` (pairs of old and new) replaced where it stands alone, and how often."""
    # Longer names come before those they begin with.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(F.sort_array(names["old"], False), "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    new = F.transform(found, lambda x: F.filter(names, lambda name: name["old"] == x)[0]["new"])
    replaced = F.array_join(F.zip_with(F.split(text, pattern, -1), F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(F.size(names) > 0, F.struct(replaced.alias("text"), F.size(found).alias("n"))).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("n")))


def name_parts(persons: DataFrame) -> DataFrame:
    """(kind, same, at, part_kind, part): every surname by itself, every given name after its surname."""
    last = F.substring_index("same", " ", -1)
    parts = persons.select("kind", "same", F.posexplode(F.split("same", " ")).alias("at", "name"))
    is_last = F.col("at") == F.size(F.split("same", " ")) - 1
    return parts.select("kind", "same", "at", F.when(is_last, SURNAME).otherwise(F.col("kind")).alias("part_kind"),
                        F.when(is_last, last).otherwise(F.concat(last, F.lit(" "), "name")).alias("part"))


def make_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, same, made) for distinct (kind, same): no two alike, and none that occurs itself.

    Names of persons are made up part by part: a surname gets the same one in all
    full names and short forms, and a given name the same one beside it.
    """
    is_person = F.col("kind").isin(*PERSONS)
    parts = cut_lineage(name_parts(entities.where(is_person)))
    single = parts.select(F.col("part_kind").alias("kind"), F.col("part").alias("same")).distinct()
    made = settle(entities.where(~is_person).select("kind", "same").union(single), key)
    names = parts.join(made.select(F.col("kind").alias("part_kind"), F.col("same").alias("part"), "made"), ["part_kind", "part"])
    part = F.when(F.col("part_kind") == SURNAME, F.initcap("made")).otherwise(F.substring_index("made", " ", -1))
    persons = names.groupBy("kind", "same").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", part.alias("name")))), lambda x: x["name"]), " ").alias("made"))
    return made.where(~is_person & (F.col("kind") != SURNAME)).union(persons)


def settle(entities: DataFrame, key: str) -> DataFrame:
    """(kind, same, made) for distinct entities and parts of names, all different within a kind.

    Entities that share a draw keep it in order of a keyed hash; the others draw
    again until all differ.
    """
    drawn = cut_lineage(entities.withColumn("draw", F.lit(0)).withColumn("made", surrogate(F.col("kind"), F.col("same"), F.col("draw"), key)))
    while True:
        order = F.struct("draw", F.xxhash64(F.lit(key), "same"), "same")
        holders = drawn.groupBy("kind", "made").agg(F.max(order).alias("holder"), F.count(F.lit(1)).alias("n"))
        real = entities.select("kind", F.col("same").alias("made"), F.lit(True).alias("real"))
        taken = holders.join(real, ["kind", "made"], "left").where("n > 1 or real")
        again = drawn.join(taken, ["kind", "made"]).where(F.col("real").isNotNull() | (order != F.col("holder"))).select("kind", "same")
        again = cut_lineage(again.withColumn("again", F.lit(1)))
        if again.isEmpty():
            return drawn.select("kind", "same", "made")
        drawn = cut_lineage(drawn.join(again, ["kind", "same"], "left").withColumn("draw", F.col("draw") + F.coalesce("again", F.lit(0))).withColumn(
            "made", F.when(F.col("again") == 1, surrogate(F.col("kind"), F.col("same"), F.col("draw"), key)).otherwise(F.col("made"))).drop("again"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and two new columns.

    Where a text names a person with a title, each part of that name is replaced
    everywhere in it, unless it is also a common word such as May. A value that is
    masked already, such as ********, stays. An empty table stays empty. ``n_entities`` counts the replaced places, ``kinds`` lists their kinds. Keep
    ``key`` secret: who has it can test guesses. A null text stays null. Repeated
    rows get the same surrogates.
    """
    clash = {"n_entities", "kinds", "_text", "_length", "_found", "_names", "_rest"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten; rename them first")
    private = docs.select(F.xxhash64("text").alias("_text"), F.length("text").alias("_length"),
                          F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "entity"))
    kind = F.col("kind")
    private = private.distinct().withColumn("kind", kind_of(F.col("entity")))
    kept, rest = split_entity(kind, F.col("entity"))
    found = cut_lineage(private.withColumn("kept", kept).withColumn("rest", rest).withColumn("same", identity(kind, F.col("rest"))))
    made = make_surrogates(found.select("kind", "same").distinct(), key)
    names = F.zip_with(F.split("rest", BETWEEN_NAMES), F.split("made", " "), lambda old, new: F.struct(old.alias("old"), in_case_of(old, new).alias("new")))
    names = F.filter(names, lambda x: (F.length(x["old"]) > 1) & ~x["old"].isin(ALSO_WORDS))
    by_text = found.join(made, ["kind", "same"]).groupBy("_text", "_length").agg(F.array_sort(F.collect_list(F.struct(
        "at", F.concat("kept", spelled(kind, F.col("rest"), F.col("made"))).alias("new"), "kind",
        F.when(kind.isin(*PERSONS), names).otherwise(F.array().cast("array<struct<old: string, new: string>>")).alias("names")))).alias("_found"))
    joined = docs.withColumn("_text", F.xxhash64("text")).withColumn("_length", F.length("text")).join(by_text, ["_text", "_length"], "left")
    known = F.array_distinct(F.flatten("_found.names"))
    # Names of the persons found are replaced in the rest of the text as well.
    joined = joined.withColumn("_names", known).withColumn("_rest", F.when(F.col("_found").isNotNull(), F.transform(
        F.split("text", ANY, -1), lambda between: replace_mentions(between, F.col("_names")))))
    text = F.array_join(F.zip_with(F.concat(F.array(F.lit("")), "_found.new"), "_rest.text", lambda new, after: F.concat(new, after)), "")
    return joined.withColumns({
        "text": F.when(F.col("_found").isNull(), F.col("text")).otherwise(text),
        "n_entities": F.coalesce(F.size("_found") + F.aggregate("_rest.n", F.lit(0), lambda a, b: a + b), F.lit(0)),
        "kinds": F.coalesce(F.array_sort(F.array_distinct("_found.kind")), F.array().cast("array<string>")),
    }).select(*docs.columns, "n_entities", "kinds")


def documents_with_surrogates(spark: SparkSession, sf_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with personal data replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key).withColumn("kinds", F.array_join("kinds", ","))

"""Replace personal data by surrogates that look alike.

E-mail addresses, phone, card and bank account numbers, IP addresses and names are found
by pattern; a name has a title or begins with a known given name. Each distinct entity has
one surrogate in the whole corpus, so the same person stays the same person everywhere, and
nobody without the key can go back.

Surrogates are distinct by construction, so none is ever drawn again. Numbers and
addresses are permuted among all that are written alike: letters stay letters, digits
digits, and punctuation, letter case, country code and top-level domain stay. The
permutation has no fixed point, so no entity keeps its text. Given and family names are
numbered in a keyed order and each number spells another name of the same gender and script.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from suite_analytics.functions.order import with_place
from suite_analytics.session import reliable

# Given names by script and gender. A name that begins with one of them needs no title to be found.
GIVEN = {
    ("latin", "female"): "Anna Clara Diana Elena Emma Eva Helena Julia Laura Lena Lucia Maria Marta Nina Nora Paula Rosa Sara Sofia Vera".split(),
    ("latin", "male"): "Adam Bruno Daniel David Erik Felix Hugo Jakob Jonas Leo Lukas Marco Martin Oskar Otto Paul Peter Simon Tomas Viktor".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Денис Егор Иван Павел Роман Сергей Юрий".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha ka ke ko la le lo ma me mo na ne no pa ra re ro sa se ta te va".split(),
    "cyrillic": "ба бе бо ва ве го да де до за ка ко ла ле ли ло ма ме ми мо на не но па ра ре ро са се та те ти".split(),
}
# Titles that name a woman, and all others.
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Srta|Госпожа"
OTHER = r"Mr|Dr|Prof|Herr|Monsieur|M(?=\.)|Señor|Sr|Господин"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
# International numbers of 8 digits and more, national ones in groups of 3-3-4 or 2-2-2-2-2, and area codes with a 0.
PHONE = (r"(?<![\w+])(?:\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,5}"
         r"|(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{1,4}[ /-]\d{5,8})(?!\w)")
# 16 digits, or another length with the first digit of a payment card; time stamps have neither.
CARD = r"(?<!\w)(?:\d{16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3})(?!\w)"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[ A-Z]{0,5}\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_WORD = r"\p{Lu}[\p{L}'-]+"
_KNOWN = "|".join(name for names in GIVEN.values() for name in names)
NAME = rf"(?<![\p{{L}}\d_])(?=\p{{Lu}})(?:(?:{FEMALE}|{OTHER})\.? {_WORD}(?: {_WORD})?|(?:{_KNOWN}) {_WORD})"
ENTITY = "|".join((EMAIL, ADDRESS, ACCOUNT, PHONE, CARD, NAME))


def _permuted(parts: Column, sizes: Column, key: Column) -> Column:
    """A keyed permutation without fixed points of number lists; part i lies below ``sizes[i]``.

    Every round shifts each second part by a digest of the others, which can be undone. Rounds
    are applied, one part is moved by one, and the rounds are undone: the result is as far from
    the original as the digests say, and never equal to it.
    """
    rounds = 4

    def turn(state: Column, step: Column) -> Column:
        at = F.least(step, 2 * rounds - step)
        others = F.filter(state, lambda _, i: i % 2 != at % 2).cast("string")
        digest = F.array(F.sha2(F.concat_ws("\x1f", key, at.cast("string"), others), 256))
        sign = F.when(step < rounds, 1).otherwise(-1)
        movable = F.array_position(F.transform(sizes, lambda s: s > 1), True) - 1
        shift = lambda d, i: F.when(step == rounds, (i == movable).cast("long")).when(
            i % 2 == at % 2, sign * F.pmod(F.xxhash64(d, i), F.lit(1 << 20))).otherwise(0)
        return F.element_at(F.transform(digest, lambda d: F.transform(
            state, lambda x, i: F.pmod(x + shift(d, i), F.get(sizes, i)).cast("long"))), 1)

    return F.aggregate(F.sequence(F.lit(0), F.lit(2 * rounds)), parts, turn)


def _rewritten(entity: Column, key: Column) -> Column:
    """The surrogate of a number or address."""
    octets = F.split(entity, r"\.").cast("array<long>")
    address = F.array_join(_permuted(octets, F.transform(octets, lambda _: F.lit(256)), key).cast("array<string>"), ".")

    # The country code of a phone number or account and the top-level domain of an e-mail address stay.
    start = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d{2}))", 0)
    end = F.regexp_extract(entity, r"(?:@.*)(\.[A-Za-z]+)$", 1)
    letters = F.split(F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end)), "")
    first = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65).otherwise(F.ascii(c))
    size = lambda c: F.when(c.between("0", "9"), 10).when(c.between("a", "z") | c.between("A", "Z"), 26).otherwise(1)
    moved = _permuted(F.transform(letters, lambda c: (F.ascii(c) - first(c)).cast("long")), F.transform(letters, size), key)
    body = F.zip_with(letters, moved, lambda c, x: F.char(first(c) + x))
    return F.when(entity.rlike(f"^(?:{ADDRESS})$"), address).otherwise(F.concat(start, F.array_join(body, ""), end))


def _spelled(number: Column, script: Column) -> Column:
    """Another name for every number."""
    base, length = 32, 5
    # An odd factor spreads neighbouring numbers over all names of five syllables; higher numbers get longer names.
    spread = F.pmod(number * 7_919_111, F.lit(base**length)) + F.floor(number / base**length) * base**length
    digits = F.transform(F.sequence(F.lit(0), F.when(number < base**length, length - 1).otherwise(2 * length - 1)),
                         lambda i: F.floor(spread / F.pow(F.lit(base), i)).cast("long") % base)
    syllables = F.when(script == "cyrillic", F.array(*map(F.lit, SYLLABLES["cyrillic"]))).otherwise(F.array(*map(F.lit, SYLLABLES["latin"])))
    return F.initcap(F.array_join(F.transform(digits, lambda d: F.get(syllables, d)), ""))


def _name_parts(entities: DataFrame) -> DataFrame:
    """Title with its space, given name and family name of every name; the first two may be empty."""
    title = F.regexp_extract("entity", rf"^(?:{FEMALE}|{OTHER})\.? ", 0)
    words = F.split(F.substring(F.col("entity"), F.length("title") + 1, F.length("entity")), " ")
    return entities.withColumn("title", title).withColumn("words", words).select(
        "entity", "key", "title", F.when(F.size("words") > 1, F.col("words")[0]).otherwise("").alias("given"), F.element_at("words", -1).alias("family"))


def _named(entities: DataFrame) -> DataFrame:
    """``entity`` and ``surrogate`` of all names, and of titled ones also how they read without title."""
    names = reliable(_name_parts(entities))
    script = lambda word: F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    women = [name for (_, gender), known in GIVEN.items() if gender == "female" for name in known]
    # A given name is a woman's if any mention of it says so, so that it has one surrogate.
    given = names.where("given <> ''").groupBy("given", "key").agg(
        F.when(F.bool_or(F.col("title").rlike(f"^(?:{FEMALE})\\b") | F.col("given").isin(women)), "female").otherwise("male").alias("kind"))
    words = given.select("kind", F.col("given").alias("word"), "key").union(
        names.select(F.lit("family"), "family", "key").distinct()).withColumn("script", script(F.col("word")))
    placed = with_place(words, F.col("kind"), F.col("script"), F.sha2(F.concat_ws("\x1f", "key", "word"), 256))
    starts = placed.groupBy("kind", "script").agg(F.min("place").alias("start"))  # six rows at most
    number = F.col("place") - F.col("start")
    usual = F.lit(None).cast("string")
    for (of_script, gender), known in GIVEN.items():
        usual = F.when((F.col("kind") == gender) & (F.col("script") == of_script), F.get(F.array(*map(F.lit, known)), number.cast("int"))).otherwise(usual)
    spelled = reliable(placed.join(F.broadcast(starts), ["kind", "script"]).select(
        (F.col("kind") == "family").alias("is_family"), "word", F.coalesce(usual, _spelled(F.col("place"), F.col("script"))).alias("new")))
    of_given = spelled.where("not is_family").select(F.col("word").alias("given"), F.concat("new", F.lit(" ")).alias("new_given"))
    of_family = spelled.where("is_family").select(F.col("word").alias("family"), F.col("new").alias("new_family"))
    plain = F.concat(F.coalesce("new_given", F.lit("")), "new_family")
    return names.join(of_given, "given", "left").join(of_family, "family").select(
        "entity", F.concat("title", plain).alias("surrogate"),
        F.when((F.col("title") != "") & (F.col("given") != ""), F.struct(
            F.concat_ws(" ", "given", "family").alias("entity"), plain.alias("surrogate"))).alias("untitled"))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for every distinct entity, and for titled full names ``untitled``, the same pair without title.

    Entities that are written alike have distinct surrogates, and none keeps its text.
    """
    # A column of a one-row table, unlike a literal, shows in no plan and no event log.
    keyed = entities.crossJoin(F.broadcast(entities.sparkSession.createDataFrame([(key,)], "key string")))
    is_name = F.col("entity").rlike(f"^(?:{NAME})$")
    named = _named(keyed.where(is_name))
    return named.union(keyed.where(~is_name).select(
        "entity", _rewritten(F.col("entity"), F.col("key")).alias("surrogate"), F.lit(None).cast(named.schema["untitled"].dataType)))


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_replaced``, their number.

    ``key`` is the secret that surrogates are drawn with; the same key gives the same surrogates for the
    same corpus. A person named with a title is also replaced where the same text names them without.
    Null and empty texts stay as they are, and so do all other columns; one already called
    ``n_replaced`` is replaced. Repeated rows get equal results.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    row = F.struct(*columns).alias("row")
    found = docs.select(row, F.explode(F.array(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("found"))
    clean = found.where("found is null or size(found) = 0").select("row.*", F.lit(0).cast("long").alias("n_replaced"))
    # Texts are told apart by two hashes, so that ids may repeat or be missing.
    marked = reliable(found.where("size(found) > 0").withColumn("t1", F.xxhash64("row.text")).withColumn("t2", F.xxhash64(F.lit(1), F.reverse("row.text"))))
    mentions = marked.select("t1", "t2", F.explode(F.array_distinct("found")).alias("entity")).distinct()
    table = reliable(surrogate_table(reliable(mentions.select("entity").distinct()), key))
    maps = mentions.join(table, "entity").groupBy("t1", "t2").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("names"), F.collect_set("untitled").alias("untitled"))
    pieces = F.split("row.text", ENTITY, -1)
    text = F.array_join(F.concat(
        F.flatten(F.zip_with(F.slice("pieces", 1, F.size("found")), "found", lambda p, e: F.array(p, F.element_at("names", e)))),
        F.slice("pieces", -1, 1)), "")
    without_title = F.expr(
        r"aggregate(untitled, new_text, (t, u) -> regexp_replace(t, concat('(?<!\\p{L})', u.entity, '(?!\\p{L})'), u.surrogate))")
    replaced = marked.join(maps, ["t1", "t2"]).withColumn("pieces", pieces).withColumn("new_text", text).withColumn("new_text", without_title)
    return clean.unionByName(replaced.select(
        *(F.col("new_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns), F.size("found").cast("long").alias("n_replaced")))

"""Lines that repeat across a corpus, word for word or nearly, each kept once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.components import components
from cohortflow.llm.shared import sized
from cohortflow.llm.text_sql import let, shingles, words
from cohortflow.session import stored

_BAG = 256
_PIVOTS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word, with its document, its place there and a hash of its words.

    With 64 bits, three pairs of lines would be taken for equal among ten billion distinct ones.
    """
    rows = docs.select("id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # A condition on the words themselves would have every line split twice.
    rows = rows.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("id", "copy", "line", words(F.col("text")).alias("words"))
    return rows.withColumn("digest", F.xxhash64("words"))


def find_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, samples: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The lines to drop: those that repeat an earlier one, or nearly do.

    One row per line: the document's id, ``copy`` (a hash of its text),
    ``line`` (from 0), and ``kept_id`` and ``kept_line``, where the group's
    first occurrence stands. Lines are compared by their words, in lower case
    and without punctuation.

    Equal lines are one, however short. Distinct lines are compared if they
    share one of the ``samples`` runs of words that each is indexed under. A
    pair counts if its edit similarity in words, one minus the edits per word
    of the longer line, is at least ``similarity``. Groups follow such links
    over any distance. More ``samples`` find more of the long lines that are
    only just similar.

    Null texts have no lines. Rows with equal id and text are one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = _lines(texts).select("id", "copy", "line", "digest", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    keys, letters = _keys(F.col("hashes"), samples).alias("keys"), _letters(F.col("hashes")).alias("letters")
    occurrences = stored(hashed.select("id", "copy", "line", "digest", keys, letters), "lines")
    distinct = occurrences.groupBy("digest").agg(F.min(F.struct("id", "copy", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = stored(distinct, "distinct-lines")
    roots = _groups(occurrences, similarity)

    grouped = distinct.join(roots, F.col("digest") == F.col("node"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    near = grouped.join(firsts, "root").select("digest", "kept")
    exact = distinct.where("n > 1").join(near.select("digest"), "digest", "left_anti").select("digest", F.col("first").alias("kept"))
    dropped = occurrences.select("id", "copy", "line", "digest").join(near.union(exact), "digest")
    dropped = dropped.where(~F.struct("id", "copy", "line").eqNullSafe(F.col("kept")))
    return dropped.select(
        F.col("id").alias(id_col), "copy", "line", F.col("kept.id").alias("kept_id"), F.col("kept.line").alias("kept_line")
    )


def _traits(letters: Column) -> Column:
    """Of a line's words, the number, and 256 bits of which each word sets one, as four longs."""

    def bag(codes: Column, part: int) -> Column:
        bit = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)))
        grown = lambda bits, code: F.when(F.shiftright(code, 6) == part, bits.bitwiseOR(bit(code))).otherwise(bits)
        return F.aggregate(codes, F.lit(0).cast("long"), grown)

    codes = F.transform(F.split(letters, ""), lambda letter: F.ascii(letter).bitwiseAND(F.lit(_BAG - 1)))
    return let(codes, lambda own: F.struct(F.size(own).alias("size"), *[bag(own, i).alias(f"bag_{i}") for i in range(_BAG // 64)]))


def _keys(hashes: Column, samples: int) -> Column:
    """The runs of hashed words that a line is indexed under: those with the smallest hashes, so that similar lines choose alike.

    With one edit per five words, lines of up to 19 words keep a run of three
    words, and longer ones a run of four. Only a five-word line with another
    word in its middle does not, so its outer words are a key too. Lines of 16
    to 19 words may be similar to shorter and to longer ones and have both
    kinds of run. Shorter lines are similar only if they are equal.
    """
    smallest = lambda width: F.slice(F.sort_array(F.array_distinct(shingles(hashes, width))), 1, samples)
    none = F.array().cast("array<bigint>")
    n = F.size(hashes)
    outer = F.array(F.xxhash64(*[F.get(hashes, F.lit(i)) for i in (0, 1, 3, 4)]))
    return (
        F.when(n < 5, none).when(n == 5, F.concat(smallest(3), outer)).when(n < 16, smallest(3))
        .when(n < 20, F.concat(smallest(3), smallest(4))).otherwise(smallest(4))
    )


def _alike(similarity: float) -> Column:
    """Whether the lines in rows ``a`` and ``b`` can be similar by their traits alone.

    Each edit takes at most one word out of a line, so similar lines have few words that the other lacks.
    """
    most = _most_edits(similarity)
    alike = F.abs(F.col("a.traits.size") - F.col("b.traits.size")) <= most
    bags = [[F.col(f"{x}.traits.bag_{i}") for i in range(_BAG // 64)] for x in "ab"]
    for own, other in (bags, bags[::-1]):
        alike &= sum(F.bit_count(x.bitwiseAND(F.bitwise_not(y))) for x, y in zip(own, other, strict=True)) <= most
    return alike


def _similar(similarity: float) -> Column:
    """Whether the lines in rows ``a`` and ``b`` are similar, word by word. The cheap tests come first."""
    most, alike = _most_edits(similarity), _alike(similarity)
    letters = [F.col(f"{x}.letters") for x in "ab"]
    for own, other in (letters, letters[::-1]):
        alike &= F.length(F.call_function("translate", own, other, F.lit(""))) <= most
    # Beyond the bound given, levenshtein stops early and returns -1.
    return alike & (F.call_function("levenshtein", *letters, F.floor(most).cast("int")) >= 0)


def _most_edits(similarity: float) -> Column:
    return (1 - similarity) * F.greatest("a.traits.size", "b.traits.size") + 1e-9


def _groups(occurrences: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root``, the smallest line it is linked to by any path, for every line that is nearly equal to another.

    A line copied thousands of times with small changes would give millions
    of pairs. So the lines that share a key are first compared with the
    smallest of them alone. Where this leaves many groups, all lines are
    compared with one line of each of eight. Only those that are still apart
    are compared with each other, inside the join, which passes on true links
    only.

    Most lines that share a key are not similar, and their traits tell. Whole
    lines are fetched only for the others, so they are never moved key by key.
    """
    index = _shared_keys(occurrences)
    lines = _compared(index.select("digest").distinct(), occurrences)
    traits = lines.select("digest", "traits")

    def paired(pairs: DataFrame, own: DataFrame) -> DataFrame:
        return pairs.join(own.withColumnRenamed("digest", "one"), "one").alias("a").join(own.alias("b"), "digest")

    def similar(pairs: DataFrame) -> DataFrame:
        near = stored(paired(pairs.distinct(), traits).where(_alike(similarity)).select("one", "digest"), "near-lines")
        whole = _only(lines, near.select("digest").union(near.select("one")))
        return paired(near, whole).where(_similar(similarity)).select(F.col("one").alias("a"), F.col("digest").alias("b"))

    roots = stored(components(similar(index.where("digest != low").select(F.col("low").alias("one"), "digest"))), "line-groups")
    apart = _apart(index, roots)
    many = apart.where(~F.exists("pivots", F.isnull)).select("digest", "root", F.explode("pivots").alias("one"))
    roots = _merged(roots, similar(many.where("root != one").select("one", "digest")))
    apart = _apart(apart, roots).select("key", "digest", "root")

    a, b = F.col("a.digest"), F.col("b.digest")
    pair = (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
    known = apart.join(traits, "digest")
    near = stored(known.alias("a").join(known.alias("b"), pair & (a != b) & _alike(similarity), "left_semi").drop("traits"), "near-lines")
    whole = near.join(_only(lines, near.select("digest")), "digest")
    others = whole.alias("a").join(whole.alias("b"), pair & (a < b) & _similar(similarity))
    return _merged(roots, others.select(a.alias("a"), b.alias("b")))


def _shared_keys(occurrences: DataFrame) -> DataFrame:
    """``key`` and ``digest`` of the lines indexed under each key that different lines share, and ``low``, the smallest of them.

    All rows of a key meet once, so neither the shared keys nor the lines need to be sent to every machine.
    """
    index, key = occurrences.select("digest", F.explode("keys").alias("key")), Window.partitionBy("key")
    index = index.select("key", "digest", F.min("digest").over(key).alias("low"), F.max("digest").over(key).alias("high"))
    return stored(index.where("low != high").select("key", "digest", "low").distinct(), "line-index")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Groups joined by further links. Only the groups' roots are linked anew, not all their lines."""
    ends = links
    for end in links.columns:
        own = roots.select(F.col("node").alias(end), F.col("root").alias("own"))
        ends = ends.join(own, end, "left").withColumn(end, F.coalesce("own", end)).drop("own")
    further = components(ends).select(F.col("node").alias("root"), F.col("root").alias("least"))
    moved = roots.join(further, "root", "left").select("node", F.coalesce("least", "root").alias("root"))
    alone = further.join(roots.select(F.col("node").alias("root")), "root", "left_anti")
    return stored(moved.union(alone), "line-groups")


def _apart(index: DataFrame, roots: DataFrame) -> DataFrame:
    """The lines of each key that stand in several groups, with their ``root``.

    ``pivots`` are up to eight of the key's roots, each the smallest of its remainder; null where there is none.
    """
    grouped = index.select("key", "digest").join(roots, F.col("digest") == F.col("node"), "left")
    grouped = stored(grouped.select("key", "digest", F.coalesce("root", "digest").alias("root")), "line-roots")
    pivots = [F.min(F.when(F.pmod("root", F.lit(_PIVOTS)) == i, F.col("root"))) for i in range(_PIVOTS)]
    roots = grouped.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.array(*pivots).alias("pivots"))
    return grouped.join(roots.where("least != most").select("key", "pivots"), "key")


def _only(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    return lines.join(sized(wanted.distinct()), "digest", "left_semi")


def _compared(wanted: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Traits and letters of the wanted lines."""
    wanted = sized(stored(wanted, "wanted-lines"), 1_000_000)
    lines = occurrences.select("digest", "letters").join(wanted, "digest").dropDuplicates(["digest"])
    return stored(lines.select("digest", _traits(F.col("letters")).alias("traits"), "letters"), "compared-lines")


def _letters(hashes: Column) -> Column:
    """A string with one character for each hashed word, equal for equal words, so that edits are counted in words.

    Null for lines of under five words, which are similar only if they are equal.
    """
    code = lambda h: F.hex(F.pmod(h, F.lit(20_000)) + 0x4E00)
    return F.when(F.size(hashes) >= 5, F.decode(F.unhex(F.array_join(F.transform(hashes, code), "")), "UTF-16BE"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each repeated line left in one place only; no document is dropped, and other columns stay.

    ``options`` are those of ``find_repeated_lines``.
    """
    found = find_repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
    lists = found.groupBy(F.col(id_col).alias("of_id"), F.col("copy").alias("of_copy")).agg(F.collect_set("line").alias("lines"))
    joined = docs.join(lists, docs[id_col].eqNullSafe(lists["of_id"]) & (F.xxhash64(docs[text_col]) == lists["of_copy"]), "left")
    left = F.filter(F.split(docs[text_col], "\n"), lambda _, i: ~F.array_contains(lists["lines"], i))
    text = F.when(lists["lines"].isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])

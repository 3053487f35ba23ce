"""Grouping spelling variants: words one edit apart, found over a trie of all words.

The trie is a distributed edge table, its nodes named by hashes of their prefixes; an
edge spans all letters up to the next fork. A frontier of (word, position, node) states
walks it, one join per level of forks: a state spends its one edit at some position and
must match exactly from there on. Words that end where a state does are neighbours.

One half of a word always matches exactly. So there are two tries, of the words and
of the words read backwards, and an edit is only tried behind the half that
matched. That keeps the frontier off the top of the tries, where every word meets
every letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize, new_work_dir

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Each form is at least ten times as frequent as the one before, so this many doublings follow any chain.
DOUBLINGS = 5


def words_in(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters of ``min_length`` or more, once per occurrence, with A to Z in lower case: ``doc_id``, ``word``."""
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text_col, F.lit(f"({WORD})"))).alias("word"))
    return runs.where(F.length("word") >= min_length).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def both_ways(words: DataFrame) -> DataFrame:
    """Every word read forwards and backwards: ``back``, ``s`` (its letters in that order), ``size``, ``half``."""
    half = F.floor(F.length("word") / 2).cast("int")
    ways = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), F.length("word").alias("size"), half.alias("half"))
    return ways.withColumn("s", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))


def node(depth: str) -> str:
    """SQL for the name of the trie node that the first ``depth`` letters of ``s`` lead to."""
    return f"xxhash64(back, substring(s, 1, {depth}))"


def trie(steps: DataFrame) -> DataFrame:
    """One row per node that several words run through: ``node``, ``ends`` and ``children``.

    ``ends`` is the word that ends at the node. A child has the letters to the next fork or end of
    a word (``label``), the node there (``to``, null if nothing follows) and the word that ends there
    (``ends``). No node has more children than there are letters.
    """
    edges = steps.groupBy("node", F.expr("substring(s, at + 1, 1)").alias("c")).agg(
        F.min("s").alias("s"), F.max("s").alias("most"), F.first("back").alias("back"), F.first("at").alias("at")
    )
    # What the first and the last of sorted words share, all of them share.
    fork = "get(filter(sequence(at + 1, length(s)), i -> substring(s, i, 1) != substring(most, i, 1)), 0) - 1"
    edges = edges.withColumn("fork", F.expr(f"if(c = '' OR s = most, length(s), coalesce({fork}, length(s)))"))
    child = f"""if(c != '', struct(substring(s, at + 1, fork - at) AS label,
        if(s = most, NULL, {node("fork")}) AS to, if(fork = length(s), s, NULL) AS ends), NULL)"""
    nodes = edges.groupBy("node").agg(F.max(F.expr("if(c = '', s, NULL)")).alias("ends"), F.collect_list(F.expr(child)).alias("children"))
    return nodes.where("size(children) > 1 OR ends IS NOT NULL OR children[0].to IS NOT NULL")


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared work folder and read back."""
    folder = new_work_dir(rows.sparkSession, "spelling")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of distinct words that differ by one inserted, deleted or replaced letter."""
    # Every word at every node of its lower half: for the trie and to start from.
    steps = both_ways(words).select("back", "s", "size", "half", F.explode(F.expr("sequence(half, size)")).alias("at"))
    steps = steps.select(F.expr(node("at")).alias("node"), "back", "s", "size", "half", "at")
    nodes = stored(trie(steps))

    def follow(first: str, after: str, skipped: int) -> str:
        """SQL for the children whose label, without its ``skipped`` first letters, goes on in ``s`` behind ``after``."""
        length = f"length(x.label) - {skipped}"
        fits = f"{first} AND substring(x.label, {skipped + 1}) = substring(s, {after} + 1, {length})"
        return f"transform(filter(children, x -> {fits}), x -> struct(x.to AS to, x.ends AS ends, {after} + {length} AS at))"

    # A word tries its edit at every position of the half that follows the matched one.
    starts = steps.where("at < size AND at >= if(back, size - half, half)").join(nodes, "node")
    replaced = follow("left(x.label, 1) != substring(s, at + 1, 1)", "(at + 1)", 1)
    dropped = follow("true", "(at + 1)", 0)
    last_dropped = "if(at + 1 = size AND ends IS NOT NULL, array(struct(CAST(NULL AS BIGINT) AS to, ends, size AS at)), array())"
    step = starts.selectExpr("s", "size", "back", f"inline(concat({replaced}, {dropped}, {last_dropped}))")
    found = None
    while True:
        states = stored(step.where("if(at = size, ends IS NOT NULL, to IS NOT NULL)"))
        near = states.where("at = size").selectExpr("if(back, reverse(s), s) AS word", "if(back, reverse(ends), ends) AS near")
        found = near if found is None else found.unionAll(near)
        walking = states.where("at < size").select("s", "size", "back", "at", F.col("to").alias("node"))
        if walking.isEmpty():
            break
        step = walking.join(nodes, "node").selectExpr("s", "size", "back", f"inline({follow('true', 'at', 0)})")
    # Dropping a letter leads from the longer word to the shorter; the way back is the insertion.
    both = found.unionAll(found.where("length(near) < length(word)").selectExpr("near AS word", "word AS near"))
    return both.distinct()


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """One row per word: its count, its neighbours and the more usual spelling it stands for.

    ``words`` has one row per occurrence. Words are those of ``min_length`` letters and
    ``min_count`` occurrences or more; null and shorter ones are left out. Two words are near if one
    letter is inserted, deleted or replaced. ``form`` is the near word with the most
    occurrences (ties: the smallest), if it has ``factor`` (2 or more) times those of the word, else null; ``root`` is where
    following forms ends. Result: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.
    """
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length).groupBy("word")
    counted = materialize(counted.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = one_edit_pairs(counted.select("word")).join(counted.selectExpr("word AS near", "n AS near_n"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    chosen = F.when(F.col("best.near_n") >= factor * F.col("n"), F.col("best"))
    rows = counted.join(best, "word", "left").withColumn("best", chosen)
    rows = materialize(
        rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n"))
    )
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

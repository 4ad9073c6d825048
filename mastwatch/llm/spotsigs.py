"""Document fingerprints by SpotSigs (Theobald et al., 2008), with built-in functions only.

Common words mark running prose and are rare in menus and banners. A spot signature is one such
anchor with the chain of content words that follows it, and a fingerprint is a text's set of
signatures. Sets can only be alike if their lengths are, so matching partitions them by length and
prunes pairs before it intersects them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.components import connected_components, with_component
from mastwatch.llm.corpus import deduplicate_by_id, stored
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.joins import join_dimension

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be by for from had has have in is it of on that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von war zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las los para por se una y
""".split()

_POSTING_LIST_KEY = ["signature", "band"]


@dataclass(frozen=True)
class SpotSigsSettings:
    """After each of ``anchors``, a signature takes ``chain`` content words, ``distance`` apart."""

    anchors: tuple[str, ...] = tuple(COMMON_WORDS)
    chain: int = 2
    distance: int = 1


def with_signatures(
    rows: DataFrame, text: str, name: str, spots: SpotSigsSettings = SpotSigsSettings()
) -> DataFrame:
    """Add ``name``: the sorted, distinct 64-bit signatures of the column ``text``.

    Words are runs of letters, marks and digits, in lower case. The start of a text counts as an
    anchor, and a chain ends early at the end of the text. In a text with no common word every word
    is an anchor; a text with no word is its own one signature. A null or empty text has none.
    """
    # Working names keep the caller's columns from clashing with those added here.
    hidden = {column: f"given_{index}" for index, column in enumerate(rows.columns)}
    work = with_columns_no_pushdown(
        extend(rows.toDF(*hidden.values()), text=f"nvl({hidden[text]}, '')"),
        words=r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)",
    )
    flags = F.transform("words", lambda word: word.isin(*spots.anchors))
    work = with_columns_no_pushdown(
        work.select("*", F.explode(F.array(flags)).alias("is_anchor")),
        anchors="array_compact(transform(is_anchor, (flag, at) -> if(flag, at, NULL)))",
        content="filter(words, (word, at) -> NOT is_anchor[at])",
    )

    def signature(anchor: str, first: str) -> str:
        steps = (step * spots.distance - 1 for step in range(1, spots.chain + 1))
        return f"xxhash64({anchor}, {', '.join(f'get(content, {first} + {n})' for n in steps)})"

    # The anchor with n anchors before it, at word position p, has p - n content words before it.
    chains = f"""if(size(anchors) > 0,
        transform(anchors, (p, n) -> {signature("words[p]", "p - n")}),
        transform(content, (word, p) -> {signature("word", "p + 1")}))"""
    found = f"""CASE
        WHEN size(words) > 0 THEN concat(array({signature("''", "0")}), {chains})
        WHEN text != '' THEN array(xxhash64(text)) ELSE array() END"""
    work = with_columns_no_pushdown(
        work, signatures=f"sort_array(array_distinct({found}))"
    )
    kept = (
        F.col(alias).alias(column) for column, alias in hidden.items() if column != name
    )
    return work.select(*kept, F.col("signatures").alias(name))


def signatures_to_hex(signatures: str) -> str:
    """SQL for a set of signatures as one string, 16 hexadecimal digits for each."""
    return f"array_join(transform({signatures}, one -> lpad(hex(one), 16, '0')), '')"


def length_partition(signatures: str, threshold: float) -> str:
    """SQL for a set's partition. Sets that reach ``threshold`` are at most one partition apart."""
    return f"int(ln(greatest(size({signatures}), 1)) / ln({1.001 / threshold!r}D))"


def jaccard_similarity(first: str, second: str) -> str:
    """SQL for the Jaccard similarity of two sets of signatures. Two empty sets are alike."""
    shared = f"size(array_intersect({first}, {second}))"
    ratio = f"nvl(try_divide(shared, size({first}) + size({second}) - shared), 1D)"
    return f"transform(array({shared}), shared -> {ratio})[0]"


def meets_similarity_threshold(first: str, second: str, threshold: float) -> str:
    """SQL for whether two sets reach ``threshold``. Their lengths rule out most pairs unread."""
    lengths = f"size({first}), size({second})"
    too_unequal = f"try_divide(least({lengths}), greatest({lengths})) < {threshold}D"
    return (
        f"if({too_unequal}, false, {jaccard_similarity(first, second)} >= {threshold}D)"
    )


def compute_fingerprints(
    docs: DataFrame, spots: SpotSigsSettings = SpotSigsSettings()
) -> DataFrame:
    """``doc_id``, ``signatures`` and their ``fingerprint`` string for every row, from its text.

    Repeated rows and null ids are kept; other columns are ignored.
    """
    rows = with_signatures(docs.select("doc_id", "text"), "text", "signatures", spots)
    return rows.selectExpr(
        "doc_id", "signatures", f"{signatures_to_hex('signatures')} AS fingerprint"
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    spots: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """``doc_id`` and ``class_id``: the smallest id reachable over fingerprints that match.

    Equal fingerprints are matched once. The others are listed under their rarest signatures, by
    length partition. Each is first compared with the head of its lists, which settles a crowd of
    near copies at linear cost; only those outside the head's class are then compared with the rest.
    A crowd that shares only boilerplate leaves the lists before any pair is formed.

    An empty fingerprint matches nothing. Rows without an id go, and a repeated id counts once.
    """
    prints = compute_fingerprints(deduplicate_by_id(docs, "text"), spots)
    digest = "if(fingerprint = '', string(doc_id), md5(fingerprint)) AS digest"
    prints = stored(prints.selectExpr("doc_id", "signatures", digest))
    firsts = stored(aggregate_by(prints, ["digest"], first="min(doc_id)"))
    sets = stored(
        prints.join(firsts.selectExpr("first AS doc_id"), "doc_id").drop("digest")
    )

    lists = _prune_posting_lists(_build_posting_lists(sets, threshold), threshold)
    classes = connected_components(
        _filter_matching_pairs(lists.select("doc_id", "head"), sets, threshold)
    )

    lists = with_component(lists, classes, "doc_id", "own")
    lists = stored(with_component(lists, classes, "head", "main"))
    outsiders = lists.filter("own != main").selectExpr(
        *_POSTING_LIST_KEY,
        "doc_id AS other",
        "own AS theirs",
        "rank AS other_rank",
        "n AS other_n",
    )
    open_pairs = join_dimension(lists, outsiders, _POSTING_LIST_KEY, spread_by="doc_id")
    open_pairs = open_pairs.filter(
        _has_sufficient_overlap("least(rank, other_rank)", "n + other_n", threshold)
    )
    open_pairs = open_pairs.filter("own = main OR own < theirs").select(
        "doc_id", "other"
    )
    classes = connected_components(
        classes.union(_filter_matching_pairs(open_pairs, sets, threshold))
    )

    members = join_dimension(
        prints.select("doc_id", "digest"), firsts, ["digest"], spread_by="doc_id"
    )
    return with_component(members, classes, "first", "class_id").select(
        "doc_id", "class_id"
    )


def _build_posting_lists(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set under so many of its rarest signatures that any match shares one of them.

    A ``band`` is two neighbouring length partitions. ``n`` is the set's length, and ``rank`` the
    most that it can share with a set with which it has no rarer signature in common.
    """
    entries = sets.selectExpr(
        "doc_id",
        "size(signatures) AS n",
        f"{length_partition('signatures', threshold)} AS own",
        "explode(signatures) AS signature",
    )
    shared = stored(entries.groupBy("signature").count().filter("count > 1"))
    known = join_dimension(entries, shared, ["signature"], spread_by="doc_id")
    # Signatures of a single set are the rarest and need no list, so ranks count from the other end.
    ranked = extend(
        known,
        rank="row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, signature)",
    )
    rarest = ranked.filter(f"rank / n >= {threshold}D")
    bands = "explode(array(own, own + 1)) AS band"
    return stored(rarest.selectExpr("doc_id", "n", "rank", "signature", bands))


def _prune_posting_lists(lists: DataFrame, threshold: float) -> DataFrame:
    """The entries that could match a set as short as their list's shortest, which is its ``head``.

    Two sets that match both stay in the list of the rarest signature that they share.
    """
    heads = aggregate_by(
        lists, _POSTING_LIST_KEY, first="min(struct(n, doc_id))", length="count(*)"
    )
    heads = heads.filter("length > 1").selectExpr(
        *_POSTING_LIST_KEY, "first.doc_id head", "first.n shortest"
    )
    headed = join_dimension(lists, stored(heads), _POSTING_LIST_KEY, spread_by="doc_id")
    return stored(
        headed.filter(_has_sufficient_overlap("rank", "n + shortest", threshold)).drop(
            "shortest"
        )
    )


def _has_sufficient_overlap(overlap: str, lengths: str, threshold: float) -> str:
    """SQL for whether sets whose lengths sum to ``lengths`` may match with so large an overlap."""
    return f"{overlap} >= ({lengths}) * {threshold / (1 + threshold)!r}D - 1E-6"


def _filter_matching_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.toDF("a", "b").filter("a != b").distinct()
    pairs = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return pairs.filter(meets_similarity_threshold("of_a", "of_b", threshold)).select(
        "a", "b"
    )

"""Weighted source mixing in blocks of words, using only built-in Spark functions.

1. Each source's documents are concatenated in a pseudorandom order and packed into blocks.
2. Each output shard samples how many of its slots go to each source. The draw is multinomial,
   conditioned on the source totals, so shards vary randomly while the mix meets its targets.
3. A source's slots are numbered across shards and mapped to block indices by a pseudorandom
   permutation that changes every epoch. No block repeats until all have been used.
4. Slots are joined to blocks on source and block index.

Planning uses only word counts. Texts are joined in when the mix is written out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mastwatch.llm.corpus import WORD_PATTERN, deduplicate_by_id, stored
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.joins import join_dimension
from mastwatch.operators.ranking import number_rows

# Null-safe join key, so that a null source is treated like any other source.
_SOURCE_KEY = "coalesce(concat('+', source), '')"
_BUCKET_BITS = 12
_SHUFFLE_STEPS = 32
_DRAWS_PER_ROW = 256


@dataclass(frozen=True)
class MixLayout:
    """Block size, shard size and random seed of a mix.

    The same rows and layout always produce the same mix, regardless of partitioning.
    """

    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count (0 for a null text).

    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    df = deduplicate_by_id(docs, "text", "source")
    size_expr = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0)) AS size"
    return stored(df.selectExpr("doc_id", "string(source) AS source", size_expr))


def assign_cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = sizes.select("source").distinct()
    ranked = number_rows(sources, "place", sources["source"].asc_nulls_last())
    literals = ", ".join(f"{float(weight)}D" for weight in cycle)
    return ranked.selectExpr(
        "source", f"array({literals})[int((place - 1) % {len(cycle)})] weight"
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_passes: float = 2.0,
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources by weight.

    Returns ``source``, ``source_size`` and ``target``. Each target is capped at ``max_passes`` times
    the source's size, and the excess is redistributed by weight until no target exceeds its cap. A
    source without a positive weight gets a target of 0.
    """
    totals = aggregate_by(
        sizes, ["source", f"{_SOURCE_KEY} AS pool"], source_size="sum(size)"
    )
    source_weights = aggregate_by(
        weights, [f"{_SOURCE_KEY} AS pool"], weight="double(max(weight))"
    )
    sources = totals.join(source_weights, "pool", "left")
    sources = stored(
        extend(
            sources,
            weight="greatest(weight, 0D)",
            cap=f"source_size * {float(max_passes)}D",
        )
    )
    scale = 0.0
    while True:
        is_capped = f"cap <= weight * {scale!r}D"
        remaining = (
            f"sum(source_size) * {float(budget)}D - sum(if({is_capped}, cap, 0))"
        )
        (next_scale,) = sources.selectExpr(
            f"try_divide({remaining}, sum(if({is_capped}, 0, weight)))"
        ).first()
        if next_scale is None or next_scale <= scale:
            target_expr = f"least(cap, weight * {scale!r}D) AS target"
            return sources.selectExpr("source", "source_size", target_expr)
        scale = next_scale


def build_mix_plan(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Build the mix plan, with one row per document chunk in each slot of each shard.

    Columns: ``shard``, ``slot``, ``source``, ``epoch`` (the pass over the source), ``place`` (the
    chunk's offset in its block), ``doc_id``, ``first_word`` (zero-based) and ``n_words``. Each
    source contributes its target, rounded to a whole word. Only an epoch's last block can be partial.
    """
    slots = _assign_slots(
        _count_shard_slots(_compute_quotas(targets, layout), layout), layout
    )
    joined = slots.join(_pack_blocks(sizes, layout), ["pool", "block"]).filter(
        "place < room"
    )
    columns = ["shard", "slot", "source", "epoch", "place", "doc_id", "first_word"]
    return joined.selectExpr(*columns, "int(least(n_words, room - place)) AS n_words")


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each document's sampled word count, including repeats, and its source's target."""
    sampled = aggregate_by(plan, ["doc_id"], taken="sum(n_words)")
    df = extend(
        sizes.join(sampled, "doc_id", "left"),
        pool=_SOURCE_KEY,
        taken="coalesce(taken, 0)",
    )
    df = join_dimension(
        df,
        extend(targets, pool=_SOURCE_KEY).drop("source"),
        ["pool"],
        spread_by="doc_id",
    )
    return df.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_mixed_blocks(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mix as blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
    doc_chunks = aggregate_by(
        plan, ["doc_id"], pieces=f"collect_list(struct({', '.join(plan.columns)}))"
    )
    df = deduplicate_by_id(docs, "text").join(doc_chunks, "doc_id")
    df = with_columns_no_pushdown(
        df, words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)"
    )
    chunk_expr = """struct(p.shard, p.slot, p.source, p.place, doc_id,
        slice(words, p.first_word + 1, p.n_words))"""
    chunks = df.selectExpr(
        f"inline(transform(pieces, p -> {chunk_expr})) AS (shard, slot, source, place, doc_id, words)"
    )
    keys = ["shard", "slot", "source"]
    blocks = aggregate_by(
        chunks, keys, parts="sort_array(collect_list(struct(place, doc_id, words)))"
    )
    return blocks.selectExpr(
        *keys, "parts.doc_id AS doc_ids", "flatten(parts.words) AS words"
    )


def build_mixed_documents(
    docs: DataFrame, plan: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the mix with one row per document and epoch in which it is sampled.

    Columns: ``doc_id``, ``text`` and ``passthrough_cols``. A fully sampled document keeps its
    original text. Otherwise the sampled words are joined with single spaces.
    """
    epochs = aggregate_by(
        plan,
        ["doc_id", "epoch"],
        taken="sum(n_words)",
        pieces="sort_array(collect_list(struct(first_word, n_words)))",
    )
    doc_epochs = aggregate_by(
        epochs, ["doc_id"], _passes="collect_list(struct(taken, pieces))"
    )
    df = deduplicate_by_id(docs, "text", *passthrough_cols).join(doc_epochs, "doc_id")
    df = with_columns_no_pushdown(
        df, _words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)"
    )
    excerpt = "flatten(transform(pass.pieces, p -> slice(_words, p.first_word + 1, p.n_words)))"
    text_expr = f"if(pass.taken = size(_words), text, array_join({excerpt}, ' '))"
    return df.selectExpr(
        "doc_id",
        f"explode(transform(_passes, pass -> {text_expr})) text",
        *passthrough_cols,
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Return SQL that maps ``index`` through a permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size and
    needs no lookup table or sort.
    """
    partner = f"pmod(pmod(xxhash64({key}, turn), {size}) - at, {size})"
    swap_expr = f"if(xxhash64({key}, turn, greatest(at, {partner})) < 0, {partner}, at)"
    return f"aggregate(sequence(1, {_SHUFFLE_STEPS}), bigint({index}), (at, turn) -> {swap_expr})"


def _pack_blocks(sizes: DataFrame, layout: MixLayout) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document chunk.

    A document's start offset is a running sum over its source. It is computed within buckets of the
    sort key and then across bucket totals, so that no single task sorts a whole source.
    """
    block_words = layout.block_words
    df = extend(
        sizes.filter("size > 0"),
        pool=_SOURCE_KEY,
        lot=f"xxhash64(doc_id, {layout.seed})",
    )
    df = extend(df, bucket=f"shiftright(lot, {64 - _BUCKET_BITS})")
    bucket_offsets = aggregate_by(df, ["pool", "bucket"], words="sum(size)").selectExpr(
        "pool",
        "bucket",
        "sum(words) OVER (PARTITION BY pool ORDER BY bucket) - words AS base",
    )
    doc_offsets = extend(
        df.join(bucket_offsets, ["pool", "bucket"]),
        start="base + sum(size) OVER (PARTITION BY pool, bucket ORDER BY lot, doc_id) - size",
    )
    block_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    chunks = extend(
        extend(doc_offsets, block=block_expr),
        begin=f"greatest(start, block * {block_words})",
    )
    return chunks.selectExpr(
        "pool",
        "block",
        "source",
        "doc_id",
        f"int(begin - block * {block_words}) AS place",
        "int(begin - start) AS first_word",
        f"least(start + size, (block + 1) * {block_words}) - begin AS n_words",
    )


def _compute_quotas(targets: DataFrame, layout: MixLayout) -> DataFrame:
    """Compute each source's word ``quota``, blocks per epoch and total block ``draws``."""
    block_words = layout.block_words
    df = targets.selectExpr(
        f"{_SOURCE_KEY} AS pool", "source_size", "bigint(round(target)) AS quota"
    )
    df = df.filter("quota > 0 AND source_size > 0")
    df = extend(df, n_blocks=f"(source_size + {block_words - 1}) DIV {block_words}")
    partial_epoch_blocks = (
        f"(quota % source_size + {block_words - 1}) DIV {block_words}"
    )
    return extend(
        df, draws=f"quota DIV source_size * n_blocks + {partial_epoch_blocks}"
    )


def _count_shard_slots(quotas: DataFrame, layout: MixLayout) -> DataFrame:
    """Count slots per shard and source by permuting all draws and splitting them into shards."""
    (total,) = quotas.selectExpr("coalesce(sum(draws), 1)").first()
    # Number draws within buckets of sources, so the unpartitioned window only sees bucket totals.
    quotas = extend(quotas, bucket=f"shiftright(xxhash64(pool), {64 - _BUCKET_BITS})")
    bucket_offsets = aggregate_by(quotas, ["bucket"], tickets="sum(draws)").selectExpr(
        "bucket", "sum(tickets) OVER (ORDER BY bucket) - tickets AS base"
    )
    ranges = extend(
        quotas.join(bucket_offsets, "bucket"),
        stop="base + sum(draws) OVER (PARTITION BY bucket ORDER BY pool)",
    )
    draw_batches = extend(
        ranges, lot=f"explode(sequence(stop - draws, stop - 1, {_DRAWS_PER_ROW}))"
    )
    draws = extend(
        _repartition_by_key(draw_batches, "lot"),
        ticket=f"explode(sequence(lot, least(lot + {_DRAWS_PER_ROW}, stop) - 1))",
    )
    shard_expr = f"{permute_index('ticket', f'{total}L', str(layout.seed))} DIV {layout.shard_blocks}"
    keys = ["shard", "pool", "source_size", "quota", "n_blocks"]
    return aggregate_by(extend(draws, shard=shard_expr), keys, n_slots="count(*)")


def _assign_slots(counts: DataFrame, layout: MixLayout) -> DataFrame:
    """Return each slot with its assigned ``block`` and its source's remaining quota (``room``)."""
    block_words = layout.block_words
    seed = layout.seed
    first_draw = "sum(n_slots) OVER (PARTITION BY pool ORDER BY shard) - n_slots"
    counts = extend(
        _repartition_by_key(extend(counts, first_draw=first_draw), "shard"),
        first_slot="sum(n_slots) OVER (PARTITION BY shard ORDER BY pool) - n_slots",
        shard_size="sum(n_slots) OVER (PARTITION BY shard)",
    )
    slots = extend(
        extend(counts, nth="explode(sequence(0, n_slots - 1))"),
        epoch="(first_draw + nth) DIV n_blocks",
        step="(first_draw + nth) % n_blocks",
        n_full=f"source_size DIV {block_words}",
    )
    permuted_block = permute_index("step", "n_full", f"pool, epoch, {seed}")
    # Force a sort-merge join. Spark would otherwise estimate the size of the slots from the few
    # rows before the explode, and broadcast them.
    return slots.selectExpr(
        "shard",
        f"int({permute_index('first_slot + nth', 'shard_size', f'shard, {seed}')}) AS slot",
        "pool",
        "int(epoch) AS epoch",
        f"if(step < n_full, {permuted_block}, step) AS block",
        f"quota - epoch * source_size - step * {block_words} AS room",
    ).hint("merge")


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count.

    The rows are small but expensive to process, and Spark would otherwise coalesce them into a
    single task based on their size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )

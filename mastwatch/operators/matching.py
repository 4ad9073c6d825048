"""Conditional as-of joins: match each row to the latest earlier row meeting a second condition.

There are two use cases: finding a cell's latest earlier report that had *already arrived* when the
current one did, and finding its latest earlier incident that was *still active*. Joining on the
cell and filtering would pair every row with every earlier one. Instead, rows are numbered by cell
and time and split into fixed-size blocks, regardless of skew. Most rows match the immediately
preceding candidate, which a window function finds. The rest search a tree of block minima, with
one bounded join per tree level. Small cells need no joins: their rows and block minima are
searched as arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.joins import union_by_name
from mastwatch.operators.ranking import number_rows
from mastwatch.session import stage_to_parquet

BLOCK_ROWS = 1_024
ARRAY_BLOCK_ROWS = 128


def conditional_asof_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add to each left row the ``offer`` of its cell's latest matching right row, or null.

    Both sides have ``cell_id`` and the bigint columns ``at`` and ``level``. A right row matches if
    ``right.at < left.at`` and ``right.level <= left.level``. Ties on ``at`` are broken by the
    smallest ``offer``, which must not be null.
    """
    candidate_struct = "struct(cell_id, level, offer) AS _offer"
    combined = union_by_name(
        left, right.selectExpr("cell_id", "at", "level", candidate_struct)
    )
    numbered = number_rows(
        combined, "_row", "cell_id", "at", F.desc_nulls_first("_offer.offer")
    )
    block_window = (
        f"PARTITION BY _row DIV {BLOCK_ROWS} ORDER BY _row ROWS UNBOUNDED PRECEDING"
    )
    first_pass = extend(
        numbered, _found=f"last(_offer) IGNORE NULLS OVER ({block_window})"
    )
    first_pass = stage_to_parquet(first_pass.filter("_offer IS NULL").drop("_offer"))

    is_resolved = "coalesce(_found.level <= level OR _found.cell_id != cell_id, false)"
    unresolved = stage_to_parquet(
        first_pass.filter(f"NOT {is_resolved}").drop("_found")
    )
    (max_row_number,) = unresolved.selectExpr("coalesce(max(_row), 0)").first()
    candidates = numbered.filter("_offer IS NOT NULL").selectExpr(
        "_row AS place", "level AS lowest", "_offer AS _found"
    )
    probes = unresolved.selectExpr("_row", "level", "_row AS bound")
    positions = _find_last_at_most(probes, candidates.drop("_found"), max_row_number)
    second_pass = unresolved.join(
        positions.join(candidates, "place").select("_row", "_found"), "_row", "left"
    )
    output_cols = [name for name in left.columns if name not in ("at", "level")]
    resolved = first_pass.filter(is_resolved).unionByName(second_pass)
    return resolved.selectExpr(
        *output_cols, "IF(_found.cell_id = cell_id, _found.offer, NULL) AS offer"
    )


def conditional_asof_join_small_cells(df: DataFrame) -> DataFrame:
    """Run an array-based self-join with the semantics of :func:`conditional_asof_join`.

    All rows form the right side, and those where ``asks`` is true also form the left side.
    Every cell must fit in one task. Existing partitioning by cell is preserved.
    """
    output_cols = [
        name for name in df.columns if name not in ("at", "level", "offer", "asks")
    ]
    payload_fields = ", ".join(name for name in output_cols if name != "cell_id")
    entry_struct = (
        f"struct(-at AS age, offer, asks, level, struct({payload_fields}) AS own)"
    )
    block_size = ARRAY_BLOCK_ROWS

    def build_last_match_expr(levels_col: str, start: str, end: str) -> str:
        is_match = f"IF(j < {end}, {levels_col}[j] <= levels[i], false)"
        return f"array_max(filter(sequence(int({start}), int({end})), j -> {is_match}))"

    same_block_match = build_last_match_expr(
        "levels", f"bound - bound % {block_size}", "bound"
    )
    earlier_block = build_last_match_expr("lowest", "0", f"bound DIV {block_size}")
    earlier_block_match = build_last_match_expr(
        "levels", f"block * {block_size}", f"(block + 1) * {block_size}"
    )
    cells = aggregate_by(
        df, ["cell_id"], entries=f"sort_array(collect_list({entry_struct}), false)"
    )
    cells = with_columns_no_pushdown(
        cells, ages="entries.age", levels="entries.level", asks="entries.asks"
    )
    cells = with_columns_no_pushdown(
        cells,
        lowest=f"""transform(
            sequence(1, size(levels), {block_size}), start -> array_min(slice(levels, start, {block_size}))
        )""",
    )
    upper_bounds = """transform(ages, (age, i) -> CASE
        WHEN NOT asks[i] THEN 0
        WHEN get(ages, i - 1) = age THEN int(array_position(ages, age)) - 1
        ELSE i
    END)"""
    positions = f"""transform({upper_bounds}, (bound, i) -> CASE
        WHEN bound = 0 THEN NULL
        WHEN levels[bound - 1] <= levels[i] THEN bound - 1
        ELSE coalesce({same_block_match}, transform(array({earlier_block}), block -> {earlier_block_match})[0])
    END)"""
    result_struct = "struct(asks[i] AS asks, entries[i].own AS own, get(entries, place).offer AS offer)"
    resolved = cells.selectExpr(
        "cell_id", f"inline(transform({positions}, (place, i) -> {result_struct}))"
    )
    return (
        resolved.filter("asks")
        .select("cell_id", "own.*", "offer")
        .select(*output_cols, "offer")
    )


def _find_last_at_most(
    probes: DataFrame, candidates: DataFrame, max_bound: int
) -> DataFrame:
    """Find each probe's largest ``place`` where ``place < bound`` and ``lowest <= level``."""
    same_block = _search_block(
        extend(probes, block=f"bound DIV {BLOCK_ROWS}"), candidates
    )
    if max_bound < BLOCK_ROWS:
        return same_block.filter("place IS NOT NULL")
    same_block = stage_to_parquet(same_block)
    block_minima = aggregate_by(
        candidates, [f"place DIV {BLOCK_ROWS} AS place"], lowest="min(lowest)"
    )
    unmatched = same_block.filter("place IS NULL").selectExpr(
        "_row", "level", "block AS bound"
    )
    earlier_blocks = _find_last_at_most(
        unmatched, block_minima, max_bound // BLOCK_ROWS
    )
    block_probes = earlier_blocks.selectExpr(
        "_row", "level", "place AS block", f"{max_bound}L AS bound"
    )
    return same_block.filter("place IS NOT NULL").unionByName(
        _search_block(block_probes, candidates)
    )


def _search_block(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    join_condition = F.expr(
        f"place DIV {BLOCK_ROWS} = block AND place < bound AND lowest <= level"
    )
    joined = probes.join(candidates, join_condition, "left")
    return aggregate_by(joined, ["_row", "level", "block"], place="max(place)")

"""Web archive index of all captures, ordered by URL key and timestamp using an external merge sort.

Each task sorts its captures into a run. Sampled splitters partition the runs into evenly sized ranges, even within the
history of a single hot URL. One task per range then does a k-way merge with a loser tree. Runs arrive in pages, sorted
by the last line of the preceding page, so the merge holds one page per run and never has to seek.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrail.llm.warc import RECORD_SCHEMA
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import get_shuffle_partitions, staged
from sharetrail.sources.filesystem import escape_pattern

_SAMPLES_PER_RANGE = 32
_PAGES_PER_BATCH = 128
_LINES_PER_BATCH = 8192
_URL_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column) -> Column:
    """An address in the form that sorts a site's pages together: ``com,example,blog)/path?a=1&b=2``.

    Scheme, user, ``www``, a default port, a final slash and the fragment go, the host is lower-cased and reversed, and
    parameters are sorted. Text that is no such address is its own key.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"\Awww\d*\.|\.\z", ""), r"\.")
    key = F.concat(
        F.concat_ws(",", F.reverse(labels)),
        F.when(
            F.concat(F.lower(scheme), port).isin("http:80", "https:443"), ""
        ).otherwise(port),
        F.lit(")/"),
        F.regexp_replace(path, r"\A/|/\z", ""),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.concat_ws("&", F.sort_array(F.split(query, "&"))))
        ),
    )
    return F.when(scheme == "", url).otherwise(key)


def write_capture_index(
    records: DataFrame, path: str, *, ranges: int | None = None, page_lines: int = 64
) -> None:
    """Write records from :func:`~sharetrail.llm.warc.read_archives` as globally sorted Parquet files.

    Records are sorted by ``url_key``, ``date`` and ``page_id``, nulls first, with ties broken deterministically by the
    remaining fields. Writes ``ranges`` files, defaulting to the number of shuffle partitions. Empty input produces an
    empty index. Payloads and extra columns are ignored.
    """
    spark = records.sparkSession
    ranges = ranges or get_shuffle_partitions(spark)
    sortable_id = F.coalesce(
        F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0"), F.lit("")
    )
    record_json = F.to_json(
        F.struct(*(field.split()[0] for field in RECORD_SCHEMA.split(",")))
    )
    lines = staged(
        records.select(
            F.concat_ws(
                " ", url_key(F.col("url")), "date", sortable_id, record_json
            ).alias("line")
        )
    )

    fraction = min(_SAMPLES_PER_RANGE * ranges / max(lines.count(), 1), 1.0)
    sample = sorted(
        row[0]
        for row in lines.sample(fraction, 0)
        .select(F.substring_index("line", " ", 3))
        .collect()
    )
    splitters = (
        [sample[len(sample) * range_id // ranges] for range_id in range(1, ranges)]
        if sample
        else []
    )

    runs = lines.sortWithinPartitions("line")
    broadcast_splitters = spark.sparkContext.broadcast(splitters)
    schema = "range int, needed_after string, is_last boolean, lines array<string>"
    pages = map_batches(runs, schema, _cut_run, broadcast_splitters, page_lines)
    partitioned = pages.repartitionById(ranges, "range").sortWithinPartitions(
        "range", "needed_after"
    )
    merged = map_batches(
        partitioned, "range int, rank bigint, line string", _merge_ranges
    )
    parts = F.split("line", " ", 4)
    parsed = merged.select(
        "range",
        "rank",
        parts[0].alias("url_key"),
        F.from_json(parts[3], RECORD_SCHEMA).alias("r"),
    )
    parsed.select("range", "rank", "url_key", "r.*").write.parquet(path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all captures with their ``url_key`` and zero-based global ``position``."""
    index = spark.read.parquet(escape_pattern(path))
    start_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    range_offsets = (
        index.groupBy("range").count().select("range", start_offset.alias("start"))
    )
    # Safe to broadcast: there is one row per range, so no more rows than a job has partitions.
    with_position = index.join(F.broadcast(range_offsets), "range").withColumn(
        "position", F.col("start") + F.col("rank")
    )
    return with_position.drop("range", "rank", "start")


def read_capture_history(spark: SparkSession, path: str, url: str) -> DataFrame:
    """Read one URL's captures, oldest first. The index is sorted, so Parquet statistics prune most of the scan."""
    captures = spark.read.parquet(escape_pattern(path)).filter(
        F.col("url_key") == url_key(F.lit(url))
    )
    return captures.orderBy("range", "rank").drop("range", "rank")


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per level for each line.

    Each internal node stores the run that lost the comparison there. After the winning run advances to its next line,
    only the comparisons on its path to the root are repeated.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(run_idx: int, other_idx: int) -> bool:
        return heads[run_idx] is not None and (
            heads[other_idx] is None or heads[run_idx] < heads[other_idx]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _cut_run(
    batches: Batches, splitters: Broadcast[list[str]], page_lines: int
) -> Columns:
    def iter_pages() -> Iterator[tuple]:
        run = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        for range_id, lines in groupby(run, partial(bisect_right, splitters.value)):
            needed_after = None
            for page, next_page in pairwise(chain(batched(lines, page_lines), [None])):
                yield range_id, needed_after, next_page is None, page
                needed_after = page[-1]

    return (
        list(zip(*rows, strict=True))
        for rows in batched(iter_pages(), _PAGES_PER_BATCH)
    )


def _merge_ranges(batches: Batches) -> Columns:
    chunks = (
        batch[start : start + _PAGES_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
    )
    for range_id, pages in groupby(
        chain.from_iterable(chunk.to_pylist() for chunk in chunks), itemgetter("range")
    ):
        for ranked in batched(
            enumerate(merge_runs(_build_run_iterators(pages))), _LINES_PER_BATCH
        ):
            yield [range_id] * len(ranked), *zip(*ranked, strict=True)


def _build_run_iterators(pages: Iterator[dict]) -> list[Iterator[str]]:
    """Build one line iterator per run over a shared page stream.

    Pages are exhausted in order of their last line, so the next page always belongs to the run that requests it.
    """
    first_pages = []
    while (page := next(pages, None)) and page["needed_after"] is None:
        first_pages.append(page)
    remaining_pages = chain([page], pages)

    def iter_lines(current_page: dict) -> Iterator[str]:
        yield from current_page["lines"]
        while not current_page["is_last"]:
            current_page = next(remaining_pages)
            yield from current_page["lines"]

    return list(map(iter_lines, first_pages))

"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block by its length, stop word density and link density: good (G), bad (B), or one of
three undecided labels: near-good (N), heading (H) and short (S). The second pass resolves undecided blocks from
their nearest good or bad neighbours. This follows Pomikálek, "Removing Boilerplate and
Duplicate Content from Web Corpora" (2011), and adds markup features: elements marked up as boilerplate never
become blocks, and lists of posts are bad. The boundaries of the page's main content (the core) count as good
neighbours, and those of a section with an ambiguous class or id as bad ones. Long prose with few links is good
both inside and outside the core.

Each page is processed within its own row, so no shuffle is needed.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import literal, is_in
from tieout.llm.batches import chunked_udf, unique_column_name, sanitize_text
from tieout.llm.html_blocks import page_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it not of on or she that the their
    they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nach nicht sich sie sind
    und von war wie wird zu
    au avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se sont sur un une à
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)
# Sentence terminators in Latin, Cyrillic, Chinese, Arabic and Indic scripts, and phrases found in legal notices.
_SENTENCE_END = literal("[.!?](?: |$)|[。！？؟।]")
_COPYRIGHT_LINE = literal("(?i)^(?:copyright )?©")
_LEGAL_NOTICE = literal("(?i)©|all rights reserved|uses? cookies")
_NON_KEYWORD_PATTERN = literal(r"(?U)[^\w, ]|\b(\w++) \1\b")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters, and the densities assume a short stop word list.

    A block is a keyword list if it has at least ``keyword_run`` distinct words, no word twice in a row, no stop
    words and no punctuation other than commas.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    link_density: float = 0.3
    core_link_density: float = 0.5
    keyword_run: int = 5
    stop_words: frozenset[str] = STOP_WORDS


def _with_word_counts(blocks: str, rules: BlockRules) -> str:
    """Build a SQL expression that adds the word counts ``n_words``, ``n_distinct`` and ``n_stop`` to each block."""
    words = r"regexp_extract_all(lower(block.text), r'[\p{L}\p{M}\p{N}]+', 0)"
    block_with_counts = f"""struct(block.text, block.tag, block.link_chars, block.zone, size(words) AS n_words,
        size(array_distinct(words)) AS n_distinct,
        size(filter(words, w -> {is_in("w", sorted(rules.stop_words))})) AS n_stop)"""
    return f"transform({blocks}, block -> transform(array({words}), words -> {block_with_counts})[0])"


def _classify_blocks(blocks: str, rules: BlockRules) -> str:
    """Build a SQL expression that labels a page's blocks, as a string with one character per block.

    A page with almost no stop words is assumed to be in a language the list does not cover, and its blocks count as
    prose if they contain a sentence terminator. A core block without stop words may be a table, so it is left
    undecided unless it is a paragraph of only keywords.
    """
    n_stop, n_words = (
        f"aggregate({blocks}.{name}, 0L, (total, n) -> total + n)"
        for name in ("n_stop", "n_words")
    )
    stop_density = f"IF(has_stop_list, try_divide(block.n_stop, block.n_words), INT(block.text RLIKE {_SENTENCE_END}))"
    link_density = "block.link_chars / length(block.text)"
    is_sentence = "block.tag = 'p' AND block.text RLIKE '[.!?]$'"
    is_notice = f"block.text RLIKE {_COPYRIGHT_LINE} OR block.zone != 'core' AND block.text RLIKE {_LEGAL_NOTICE}"
    is_keyword_list = f"""has_stop_list AND block.n_stop = 0 AND block.n_distinct >= {rules.keyword_run}
        AND block.tag IN ('p', 'div') AND NOT block.text RLIKE {_NON_KEYWORD_PATTERN}"""
    label = f"""CASE
        WHEN block.zone = 'edge' THEN 'G'
        WHEN block.zone IN ('fence', 'post') THEN 'B'
        WHEN block.tag = 'h1' AND (block.zone = 'core' OR block.link_chars = 0) THEN 'H'
        WHEN block.zone != 'core' AND {link_density} > {rules.link_density} THEN 'B'
        WHEN {link_density} > {rules.core_link_density} AND NOT ({is_sentence}) THEN 'B'
        WHEN block.tag RLIKE '^h[2-6]$' THEN 'H'
        WHEN {is_notice} THEN 'B'
        WHEN length(block.text) < {rules.short_length} THEN IF(block.zone = 'core' AND block.tag != 'div', 'N', 'S')
        WHEN {stop_density} >= {rules.high_stop_density} AND length(block.text) > {rules.long_length} THEN 'G'
        WHEN {stop_density} >= {rules.low_stop_density} OR block.zone = 'core' AND NOT ({is_keyword_list}) THEN 'N'
        ELSE 'B' END"""
    return f"""transform(array(2 * {n_stop} >= {rules.low_stop_density} * {n_words}),
        has_stop_list -> array_join(transform({blocks}, block -> {label}), ''))[0]"""


def _resolve_labels_by_context(labels: str) -> str:
    """Build a SQL expression that converts a page's label string into one keep flag per block.

    A run of undecided blocks takes the label of its two neighbours if they agree. Otherwise the good side extends
    to the farthest near-good block; a heading is also kept if good text follows it.
    """
    runs = f"regexp_extract_all(concat('B', {labels}, 'B'), '(?=([GB][^GB]*+[GB]))')"
    resolved_run = """CASE concat(left(run, 1), right(run, 1))
        WHEN 'GG' THEN repeat('G', length(run) - 1)
        WHEN 'GB' THEN rpad(repeat('G', length(trim(TRAILING 'BHS' FROM run)) - 1), length(run) - 1, 'B')
        WHEN 'BG' THEN lpad(repeat('G', length(trim(LEADING 'BS' FROM run))), length(run) - 1, 'B')
        ELSE repeat('B', length(run) - 1) END"""
    return f"transform(split(array_join(transform({runs}, run -> {resolved_run}), ''), ''), label -> label = 'G')"


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main content of each page's ``html`` into the columns ``blocks``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and ``text`` joins the blocks with a
    single space. Null or empty HTML and boilerplate-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis, with no length limit. All rows are preserved, including duplicates, and empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.
    """
    block_type = pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "link_chars": pa.int32(),
            "zone": pa.string(),
        }
    )

    @chunked_udf(
        "array<struct<text: string, tag: string, link_chars: int, zone: string>>"
    )
    def split_into_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(page_blocks, html_batch.to_pylist()), pa.list_(block_type))

    blocks_col = unique_column_name(pages, "_blocks")
    blocks_with_counts = _with_word_counts(blocks_col, rules)
    labels = _classify_blocks("counted", rules)
    main_texts = f"zip_with({blocks_col}, {_resolve_labels_by_context(labels)}, (block, stays) -> IF(stays, nullif(block.text, ''), NULL))"
    return (
        pages.withColumn(blocks_col, split_into_blocks(sanitize_text("html")))
        .withColumn(
            "blocks",
            F.expr(
                f"transform(array({blocks_with_counts}), counted -> array_compact({main_texts}))[0]"
            ),
        )
        .withColumn("text", F.array_join("blocks", " "))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(blocks_col)
    )

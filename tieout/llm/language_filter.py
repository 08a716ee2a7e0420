"""Filter out texts that match none of the languages in a corpus's labels.

Scoring a text against a profile fitted on that same text would inflate the threshold. The corpus is therefore split
into two folds by a hash of the text, and each fold is scored once against profiles fitted on the other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns, is_in
from tieout.llm.language_id import identify_languages, fit_language_profiles
from tieout.llm.scratch import materialize

_LENGTH_BUCKET_EXPR = "length(bin(n_trigrams))"
_LENGTH_BUCKETS = np.arange(65)
_BASELINE_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "usual": pa.list_(pa.float64())}
)


def _compute_baseline_scores(
    scored_df: DataFrame, min_examples: int
) -> dict[str, list[float]]:
    """Return the median score of correctly labelled texts per length bucket, for each language with enough examples.

    Scores grow with the trigram count, at most roughly as its square root. Each bucket therefore also sets a lower
    bound for the others, which covers buckets with no labelled text or mostly noise. Duplicate texts count as one
    example.
    """
    correct_by_bucket = scored_df.filter("lang = lang_pred AND score > 0").groupBy(
        "lang", *named_columns(band=_LENGTH_BUCKET_EXPR)
    )
    medians_df = correct_by_bucket.agg(
        *named_columns(
            median="median(round(score, 3))", n="approx_count_distinct(score)"
        )
    )
    baselines, n_examples = {}, {}
    for lang, bucket, median, n in medians_df.collect():
        baselines[lang] = np.maximum(
            baselines.get(lang, 0),
            median * np.sqrt(0.5 ** np.maximum(bucket - _LENGTH_BUCKETS, 0)),
        )
        n_examples[lang] = n_examples.get(lang, 0) + n
    return {
        lang: scores.tolist()
        for lang, scores in baselines.items()
        if n_examples[lang] >= min_examples
    }


def keep_labelled_languages(
    docs: DataFrame,
    min_score: float = 0.045,
    min_share: float = 0.45,
    min_examples: int = 20,
) -> DataFrame:
    """Keep rows whose full ``text`` matches any language in the ``lang`` column, preserving all columns.

    Texts that are null, empty or contain no letters are dropped. Other texts are kept when there is too little data
    to judge them: when their predicted language or their own label has fewer than ``min_examples`` labelled texts,
    which includes an unlabelled corpus. Duplicate rows are kept or dropped together; empty input gives empty output.

    Args:
        min_score: Minimum absolute score. A text that shares no trigram with a language scores within about 0.022
            of zero; the default is twice that.
        min_share: Minimum score as a fraction of the baseline for texts of similar length. A different language in
            the same script reaches about a third of the baseline, and atypical texts in the same language about half.
    """
    input_df = docs.select(
        F.struct("*").alias("doc"), "text", F.col("lang").cast("string")
    )
    folds = [input_df.filter(f"pmod(xxhash64(text), 2) = {fold}") for fold in (0, 1)]
    fold0_df, fold1_df = (
        identify_languages(test_df, fit_language_profiles(train_df))
        for test_df, train_df in (folds, folds[::-1])
    )
    scored_df = materialize(
        fold0_df.union(fold1_df).filter(F.col("text").rlike(r"\p{L}")).drop("text")
    )

    baselines = _compute_baseline_scores(scored_df, min_examples)
    # Use an Arrow table: passing a list of rows would start a second pool of Python workers on every executor.
    baselines_df = docs.sparkSession.createDataFrame(
        pa.table([list(baselines), list(baselines.values())], schema=_BASELINE_SCHEMA)
    )
    meets_threshold = (
        f"score >= greatest({min_score}, {min_share} * usual[{_LENGTH_BUCKET_EXPR}])"
    )
    keep_condition = (
        f"usual IS NULL OR NOT {is_in('lang', baselines)} OR {meets_threshold}"
    )
    return (
        scored_df.join(F.broadcast(baselines_df), "lang_pred", "left")
        .filter(keep_condition)
        .select("doc.*")
    )

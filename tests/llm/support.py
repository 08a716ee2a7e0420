"""Synthetic text generation and pure Python reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": "ta ke mi no su ra li wo ha ne".split(),
    "xb": "ber ung sch ein keit lich zü pf ach öl".split(),
    "xc": "да не ро ми ска ву ло пе жи ты".split(),
}


def prose(rng: random.Random, n_words: int, lang: str = "xa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def create_texts_df(spark, texts: Iterable[str | None]):
    """Create a DataFrame of texts with sequential ids starting at zero."""
    return create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with output or intermediate columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "odd.name"))
    )


def read_sample_table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def reference_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

"""Detect and redact personally identifiable information (PII).

Regexes match email addresses, IP addresses, card numbers and international phone numbers. A skip-chain conditional
random field (CRF) adds context-dependent entities such as names, account numbers and secrets, including their
repeated mentions in a document. Both run on whole texts in the scan stage, so no shuffle is needed.
"""

import json
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.domain import SEED
from aidlens.llm import skip_chain
from aidlens.llm.pii_examples import GIVEN_NAMES, make_examples
from aidlens.llm.pii_patterns import find_pattern_spans
from aidlens.llm.rows import collect_training_sample, with_text_fields
from aidlens.llm.skip_chain import Tagger

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def fit_tagger(
    annotated_df: DataFrame,
    names: Sequence[str] = GIVEN_NAMES,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
) -> Tagger:
    """Fit a tagger on `text` and its `spans` (kind, start, end), using a sample capped at `max_rows` and `max_bytes`.

    `names` is a lexicon of known names. Rows with null text or null spans are excluded.
    """
    sample = collect_training_sample(
        annotated_df.select("text", F.to_json("spans").alias("label")),
        max_rows,
        max_bytes,
    )
    as_tuple = itemgetter("kind", "start", "end")
    spans = [
        list(map(as_tuple, json.loads(spans_json)))
        for spans_json in sample["label"].to_pylist()
    ]
    return skip_chain.fit(sample["text"].combine_chunks(), spans, list(names))


def bootstrap_tagger(
    documents: DataFrame, n_examples: int = 2000, max_bytes: int = 1 << 20
) -> Tagger:
    """Fit a tagger for `name`, `number` and `secret` entities on an unannotated corpus.

    Training data is built by inserting synthetic mentions into `n_examples` passages from a sample capped at
    `max_bytes`. The tagger only learns the template cues, so it errs towards false negatives. Prefer `fit_tagger`
    when annotations are available.
    """
    sample = collect_training_sample(
        documents.select("text", F.lit(0).alias("label")), n_examples, max_bytes
    )
    texts, spans = zip(*make_examples(sample["text"].to_pylist(), n_examples, SEED))
    return skip_chain.fit(pa.array(texts), list(spans), GIVEN_NAMES)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace `spans` with the PII found in `text`: `kind`, `start` and exclusive `end`, in code points.

    Regex spans precede tagger spans, each ordered by kind and then start. Regex spans are always kept, even when
    different kinds overlap. Tagger spans fully covered by regex spans are dropped. Null or empty texts have no spans,
    and long texts are tagged as a single graph. All rows and other columns are preserved.
    """

    def detect_spans(texts: pa.Array) -> list:
        return [pa.array(_find_spans(texts, tagger), pa.list_(_SPAN))]

    return with_text_fields(documents, f"spans {SPANS_SCHEMA}", detect_spans)


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without spans are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        texts_with_spans = zip(texts, _find_spans(texts, tagger))
        return [
            pa.array(
                [
                    _redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )
        ]

    redacted_df = with_text_fields(
        documents.select(F.struct("*").alias("row")),
        "masked string",
        redact_batch,
        "row.text",
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _find_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans = [
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    for row_index, tagger_spans in tagger.tag(texts).items():
        covered_positions = {
            pos for _, start, end in spans[row_index] for pos in range(start, end)
        }
        spans[row_index] += sorted(
            span
            for span in tagger_spans
            if not covered_positions.issuperset(range(*span[1:]))
        )
    return spans


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

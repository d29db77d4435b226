"""Test language model scores against a byte-level reference PPM implementation and SQL."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries, queries_sql
from ebbline.llm.scoring import LanguageModel
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    make_prose,
)

TRAINING = [make_prose(seed) for seed in range(200, 230)] + EDGE_CASE_TEXTS[:5]


def context_symbol_pairs(text: str | None, order: int):
    words = (text or "").encode().lower().split()
    padded = b"\xfe" * order + b"".join(word + b" " for word in words) + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def make_reference_scorer(texts: list, order: int):
    context_counts = defaultdict(Counter)
    for context, symbol in (
        pair for text in texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += 1

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * (2 * counts[symbol] - 1) / (2 * sum(counts.values()))
                )
            if counts:
                escape_prob *= len(counts) / (2 * sum(counts.values()))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(make_documents(spark, TRAINING))


@pytest.mark.parametrize(("training", "order"), [(TRAINING, 0), (TRAINING, 6), ([], 2)])
def test_edge_case_scores_match_reference(spark, training, order):
    docs = make_edge_case_documents(spark)
    reference_scorer = make_reference_scorer(training, order)
    scores = LanguageModel.train(make_documents(spark, training), order).score(
        docs, block_bytes=1000
    )
    expected = [(row.doc_id, reference_scorer(row.text)) for row in docs.collect()]
    assert_same_rows(scores.select("doc_id", "score"), expected)


def test_byte_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"tare", b"zzre", b"zzzz", b"\xfe" * 4)
    ]
    ngrams = spark.range(256).select(
        (F.explode(F.lit(contexts)).alias("context")), "id"
    )
    log_probs = model.bytes.log_probabilities(
        ngrams.selectExpr("context * 256 + id AS gram")
    )
    totals = (
        log_probs.groupBy(F.shiftright("gram", 8))
        .agg(F.sum(F.pow(10.0, "log10")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1.0] * 4)


def test_unseen_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, model):
    text = make_prose(1)
    docs = make_documents(
        spark, [text, "".join(random.Random(0).sample(text, len(text)))]
    )
    natural, shuffled = model.score(docs).orderBy("doc_id").collect()
    assert natural.score == pytest.approx(make_reference_scorer(TRAINING, 4)(text))
    assert natural.bits_per_byte < 2.5 < 6 < shuffled.bits_per_byte


def test_empty_input_returns_no_scores(spark, model):
    assert model.score(make_documents(spark, [])).collect() == []


def test_word_model_matches_sql_and_reuses_text_shuffle(spark, small_dir):
    result = queries.document_scores(spark, small_dir)
    expected = run_sql(queries_sql.WORD_MODEL_SCORES, small_dir)
    assert_same_rows(result.toArrow().select(expected.column_names), expected)
    assert get_physical_plan(result).count("ReusedExchange") == 2

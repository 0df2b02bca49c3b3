"""Test toxicity scoring on synthetic text with mild insults, obfuscated only at inference time."""

import random
from itertools import groupby, product

import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import collect_tuples
from trackflow.llm.deobfuscation import NUM_NGRAMS, ALPHABET_SIZE, Deobfuscator
from trackflow.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    deobfuscate_texts,
    score_toxicity,
)
from trackflow.session import create_local_dataframe

INSULTS = ["idiot", "loser", "stupid", "moron"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$ER!": "loser!",
    "s t u p i d": "stupid",
    "m.o.r.o.n.": "moron.",
    "stuuuupiiid": "stupid",
    "idiiot": "idiot",
    "5-t-u-p-1-d": "stupid",
    "m*ron": "moron",
    "stu pid": "stupid",
    "1di ot": "idiot",
    "lo\u200bs\u00ader": "loser",
}


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(n, 60)} {rng.choice(INSULTS) * (n % 5 == 0)}")
        for n in range(500)
    ]
    near_duplicates = [
        (n, f"{generate_text(7, 40)} innocent bystander idiot {n}")
        for n in range(500, 700, 5)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(700)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + near_duplicates + edge_case_rows("")),
        labels(spark, label_rows),
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "ba 2024 den, fo.",
        "nor$$$ lemmi 3.14",
        "ünï 中文",
        "idiot loser",
        generate_text(3, 500),
    ]
    docs = documents(
        spark, enumerate(f"ka {text} pa" for text in [*OBFUSCATIONS, *plain_texts])
    )
    deobfuscated = [
        text for _, text in sorted(collect_tuples(deobfuscate_texts(docs, model)))
    ]
    assert deobfuscated == [
        f"ka {text} pa" for text in [*OBFUSCATIONS.values(), *plain_texts]
    ]


@pytest.mark.parametrize(
    "word", ["1d10t", "l0$$3r!", "m_o_r", "b44d.en", "5tuup*d", "5tu pid"]
)
def test_viterbi_finds_minimum_cost_path(model, word):
    deobfuscator = Deobfuscator(model.gram_costs)
    runs = [(c, len(list(run))) for c, run in groupby(word)]
    lattice = [
        deobfuscator.readings(*run, 0 < n < len(runs) - 1) for n, run in enumerate(runs)
    ]

    def path_cost(path) -> float:
        total = sum(channel_cost for _, _, channel_cost in path)
        ngram = 0
        for symbol in [*(symbol for _, symbols, _ in path for symbol in symbols), 0]:
            ngram = (
                ngram * ALPHABET_SIZE * bool(ngram % ALPHABET_SIZE) + symbol
            ) % NUM_NGRAMS
            total += float(model.gram_costs[ngram]) * bool(ngram)
        return total

    assert deobfuscator.decode(word) == "".join(
        text for text, _, _ in min(product(*lattice), key=path_cost)
    )


def test_classifies_held_out_texts(spark, model):
    inserted_words = [*INSULTS, *OBFUSCATIONS, "bystander", *[""] * 40]
    rows = [
        (n, f"{generate_text(1_000 + n, 300)} {word} {generate_text(n, 5)}")
        for n, word in enumerate(inserted_words)
    ]
    scores = dict(collect_tuples(score_toxicity(documents(spark, rows), model)))
    assert {n for n in scores if scores[n] >= 0.7} == set(
        range(len(INSULTS) + len(OBFUSCATIONS))
    )
    assert all(0 < score <= 1 for score in scores.values())


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    def make_rows(ids):
        return [
            (n, f"{generate_text(n, 30 if n % 5 == 0 else 900)} vermin vermin")
            for n in ids
        ]

    training_labels = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    trained_model = fit_toxicity(
        documents(spark, make_rows(range(200))), training_labels
    )
    clean_docs = drop_toxic(documents(spark, make_rows(range(200, 230))), trained_model)
    assert sorted(collect_tuples(clean_docs, "doc_id")) == [
        (n,) for n in range(200, 230) if n % 5
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, "\0\n\0\n" + "a " * 5_000),
        *edge_case_rows(f"{generate_text(1, 250_000)} 1diot"),
    ]
    docs = documents(spark, rows)
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns
    assert sorted_rows(collect_tuples(clean_docs, "doc_id", "text")) == sorted_rows(
        rows[:-1]
    )


def test_model_without_labels_flags_no_documents(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    untrained_model = fit_toxicity(docs, labels(spark, []))
    assert drop_toxic(docs, untrained_model).count() == 2
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []

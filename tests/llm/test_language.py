from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from starload.llm.crf import CrfModel
from starload.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, prose, table

LANGUAGES = ["de", "en", "es"]
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [(prose(rng, 80, lang), lang) for lang in ["en"] * 300 + ["de", "es"] * 40]
    rows += [(None, "xx"), ("123", "yy"), (prose(rng, 9), None), *[rows[0]] * 200]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), sample_texts=300
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 3])
    scores = rng.normal(size=(11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        positions, paths = np.arange(start, end), list(
            product(range(3), repeat=end - start)
        )
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            for transition in pairwise(path):
                counts[transition] += weight
    actual = CrfModel(np.zeros((3, 1)), transitions).marginals(scores, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], counts)


@pytest.mark.parametrize("evidence, stickiness", [(1, 3), (0.01, 12)])
def test_long_chains_match_sequential_forward_backward(evidence, stickiness):
    rng = np.random.default_rng(0)
    lengths = np.array([257, 1, 1500, 256, 513])
    scores = evidence * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.random((3, 3)) + stickiness * np.eye(3)
    potentials = np.exp(transitions)
    forward = np.exp(scores)
    backward = np.ones_like(scores)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        for pos in range(start + 1, end):
            forward[pos] *= forward[pos - 1] @ potentials / forward[pos - 1].sum()
        for pos in reversed(range(start + 1, end)):
            message = np.exp(scores[pos]) * backward[pos]
            backward[pos - 1] = potentials @ message / message.sum()
    expected = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    crf = CrfModel(np.zeros((3, 1)), transitions)
    actual = crf.probabilities(scores, lengths, np.arange(len(scores)))
    assert np.allclose(actual, expected, rtol=1e-9, atol=0)


def test_learned_transitions_favour_same_language(model):
    assert model.languages == LANGUAGES
    assert (model.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_detects_language_boundaries(spark, model):
    rng = Random(1)
    sentences = [(lang, prose(rng, 25, lang).capitalize()) for lang in LANGUAGES * 10]
    text, char_labels = "".join(f"{sentence}. " for _, sentence in sentences), []
    for lang, sentence in sentences:
        char_labels += [lang] * (len(sentence) + 2)
    (row,) = identify_languages(table(spark, [(1, text)]), model).collect()
    correct_chars = sum(
        char_labels[start:end].count(lang) for lang, start, end in row.segments
    )
    assert correct_chars > 0.96 * len(text) and row.segments[-1].end == len(text) - 2
    assert row.score == pytest.approx(1 / 3, abs=0.03)


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{prose(Random(2), 40_000, 'en')} {prose(Random(3), 120_000, 'es')}"
    (row,) = identify_languages(table(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("es", pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 € — 😀", "漢字", "one", "one"]
    rows = identify_languages(
        with_conflicting_columns(table(spark, [(None, t) for t in texts])), model
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        assert (row.text, row.size) == (text, "clutter")
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])


def make_long_tail_corpus(
    rng: Random, min_texts_per_lang: int
) -> list[tuple[str, str]]:
    """Generate labelled texts in 70 synthetic languages; the last six have one text fewer."""
    rows = []
    for lang_index in range(70):
        letters = [chr(0x4E00 + 5 * lang_index + offset) for offset in range(5)]
        for _ in range(min_texts_per_lang + (lang_index < 64)):
            words = ("".join(rng.choices(letters, k=2)) for _ in range(40))
            rows.append((" ".join(words), f"x{lang_index:02}"))
    return rows


def test_learns_long_tail_languages(spark):
    model = fit_language_model(
        table(spark, make_long_tail_corpus(Random(4), 10), LABELLED_SCHEMA)
    )
    assert len(model.languages) == 70
    rows = identify_languages(
        table(spark, make_long_tail_corpus(Random(5), 1), LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in rows)


def test_fit_samples_every_language_or_raises(spark):
    labelled_df = table(spark, make_long_tail_corpus(Random(6), 10), LABELLED_SCHEMA)
    assert len(fit_language_model(labelled_df, sample_texts=70).languages) == 70
    for limit_param in ("max_languages", "sample_texts"):
        with pytest.raises(ValueError, match=f"raise {limit_param}"):
            fit_language_model(labelled_df, **{limit_param: 69})


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "word")]), empty_model).first().lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), empty_model).isEmpty()

import random
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import deobfuscation
from kerbflow.llm.deobfuscation import make_word_rejoiner, make_deobfuscator
from kerbflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import collect_dicts
from tests.llm.corpora import (
    documents,
    generate_edge_case_texts,
    add_conflicting_columns,
)

# These insults and their obfuscated spellings below are synthetic test data.
INSULTS = ("idiot", "loser", "stupid", "fool", "silly")
NON_TOXIC_WORDS = (
    "a i the hello little green boat will sail past our old mill in 2024 today".split()
)
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comment(rng: random.Random, *extra_words: str) -> str:
    words = rng.choices(NON_TOXIC_WORDS[2:], k=rng.randint(5, 200)) + list(extra_words)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_comment(rng, *rng.sample(INSULTS, n % 3 * (n % 2))))
        for n in range(400)
    ]
    labels = [(n, int(n % 3 * (n % 2) > 0)) for n in range(400)]
    labels += [
        (None, 1),
        (0, None),
        (9000, 0),
        (9002, 0),
        (9009, 0),
        (77_777, 1),
        labels[1],
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows + generate_edge_case_texts(2000)), "toxic"
    )
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=300
    )


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("You 1d10t!", "you idiot!"),
        ("l0$3r and $tup!d", "loser and stupid"),
        ("si11y f00l", "silly fool"),
        ("the i d i o t will", "the idiot will"),
        ("l.o.s.e.r, s-t-u-p-1-d", "loser, stupid"),
        ("o u r b o a t", "our boat"),
        ("stuuuuupid fooooool, helllllo", "stupid fool, hello"),
        ("st*pid", "stupid"),
        ("i  d  i  o  t", "idiot"),
        ("the i. d. i. o. t will", "the idiot will"),
        ("l - o.s   e\nr", "loser"),
        ("iddiot, stuupid", "idiot, stupid"),
        ("s t u u u p i d", "stupid"),
        ("f o o o o l and s i l l y", "fool and silly"),
        (
            "Hello!! Little boat, in 2024: $5 + 100",
            "hello!! little boat, in 2024: $5 + 100",
        ),
        (None, ""),
    ],
)
def test_deobfuscator_decodes_only_obfuscated_words(model, disguised, restored):
    assert make_deobfuscator(model.costs)(
        pa.array([disguised], pa.string())
    ).to_pylist() == [restored]


@pytest.mark.parametrize("word", ["1d10t", "b0444t", "gr333n1", "w*11", "7h3"])
def test_decoder_finds_minimum_cost_path(model, word):
    def compute_path_cost(path) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        state = 0
        for char in "".join(candidate for candidate, _ in path) + " ":
            index = state * 32 + deobfuscation._encode_char(char)
            total = total + model.costs[index]
            state = index % 32 and index % 32**3
        return total

    best_path = min(product(*deobfuscation._word_lattice(word)), key=compute_path_cost)
    assert make_deobfuscator(model.costs)(pa.array([word]))[0].as_py() == "".join(
        candidate for candidate, _ in best_path
    )


def test_classifies_unseen_texts_despite_obfuscation(spark, model):
    rng = random.Random(5)
    toxic_texts = [
        generate_comment(rng, word)
        for word in (*INSULTS, "1D10T", "l o s e r", "stuuupid") * 5
    ]
    toxic_texts.append(" ".join([*NON_TOXIC_WORDS[2:] * 20_000, "f00l"]))
    non_toxic_rows = [
        (-1, generate_comment(rng)) for _ in range(40)
    ] + generate_edge_case_texts(2000)
    docs_df = documents(spark, [(1, text) for text in toxic_texts] + non_toxic_rows)
    scores = collect_dicts(
        score_toxicity(add_conflicting_columns(docs_df, "score"), model)
    )
    assert len(scores) == len(toxic_texts) + len(non_toxic_rows)
    for row in scores:
        assert (
            0.5 < row["score"] <= 1 if row["doc_id"] == 1 else 0 <= row["score"] < 0.5
        )


def test_split_insults_score_same_as_unsplit(spark, model):
    # These split spellings are synthetic test data.
    spellings = ["id iot", "stu.  pid", "lo-s er", "si l ly"]
    spellings += ["".join(filter(str.isalpha, spelling)) for spelling in spellings]
    docs_df = documents(
        spark, enumerate(f"the {spelling} will sail" for spelling in spellings)
    )
    scores = [
        row["score"]
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores[:4] == pytest.approx(scores[4:]) and min(scores) > 0.5


def test_rejoiner_does_not_merge_ordinary_words_or_separate_texts(model):
    texts = ["our old mill", "the id", "iot", None, "é id iot"]
    joined = make_word_rejoiner(model.costs, [b"idiot", b"oldmill"])(
        pa.array(texts)
    ).to_pylist()
    assert [text.strip() for text in joined] == [
        "our old mill",
        "the id",
        "iot",
        "",
        "é idiot",
    ]


def test_unobfuscated_text_skips_per_word_checks(model, monkeypatch):
    for name in ("bisect_left", "_SUSPICIOUS"):
        monkeypatch.setattr(
            deobfuscation, name, Mock(wraps=getattr(deobfuscation, name))
        )
    plain_text = "the idiom is lost " * 1000
    restored = make_deobfuscator(model.costs)(pa.array([f"{plain_text}l0ser id iot"]))
    joined = make_word_rejoiner(model.costs, [b"idiot", b"loser"])(restored)
    assert joined[0].as_py().strip() == f"{plain_text}loser idiot"
    assert deobfuscation.bisect_left.call_count < 10
    assert deobfuscation._SUSPICIOUS.match.call_count == 1


def test_deobfuscator_decodes_every_suspicious_span(model):
    def decode_match(match) -> str:
        build_lattice = (
            deobfuscation._spaced_lattice
            if match["spaced"]
            else deobfuscation._word_lattice
        )
        return deobfuscation._viterbi(build_lattice(match[0]), memoryview(model.costs))

    # Synthetic test data: random letters, symbols and whitespace.
    rng = random.Random(6)
    characters = "idotlSéİß日²٣_ _   .-\n'’🙂\u0301012!$*+@|"
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(25))) for _ in range(20_000)
    ]
    expected = [
        deobfuscation._SUSPICIOUS.sub(decode_match, text.lower()) for text in texts
    ]
    assert make_deobfuscator(model.costs)(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "hello"), (2, None)])
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert (
        np.max([row["score"] for row in collect_dicts(score_toxicity(docs_df, model))])
        < 0.5
    )

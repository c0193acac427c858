"""Tokenizer and reward-function jobs on small tables, against the tokenizer called directly."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from alignkit.operators.inference import apply_reward
from alignkit.plans.inference import apply_reward_function, decode_completions, sft_examples, tokenize
from alignkit.plans.math import take_first


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def chat(*turns: str) -> list[tuple[str, str]]:
    return list(zip(("user", "assistant") * len(turns), turns))


def test_texts_become_the_tokenizers_ids(spark, write, tokenizer):
    # Invented chat turns.
    root = write(chat_samples=[
        {"sample_id": 1, "split": "train", "messages": chat("Hi, é!", "Héllo  there.\n")},
        {"sample_id": 2, "split": "train", "messages": chat("No reply")}, {"sample_id": 3, "split": "test", "messages": chat("a", "b")}])
    ids = tokenizer.encode("User: Hi, é!\nAssistant: Héllo  there.\n <|endoftext|>", add_special_tokens=False).ids
    assert ids[-1] == 50256
    assert [(r["sample_id"], r["input_ids"], r["n_tokens"]) for r in tokenize(spark, root).collect()] == [(1, ids, len(ids))]
    example = sft_examples(spark, root).first()
    assert (example["input_ids"], example["labels"]) == (ids[:-1], ids[1:])


def test_generated_ids_are_decoded_after_the_prompt(spark, write, tokenizer):
    ids = tokenizer.encode(" the answer\nis 5. ", add_special_tokens=False).ids
    root = write(rollouts=[{"rollout_id": 1, "token_ids": [*ids, 50256]}, {"rollout_id": 2, "token_ids": []}])
    texts = [{r["rollout_id"]: r["text"] for r in decode_completions(spark, root, prompt_tokens=n).collect()} for n in (0, 1)]
    assert texts[0] == {1: "the answer\nis 5.", 2: ""}
    assert texts[1] == {1: tokenizer.decode(ids[1:]).strip(), 2: ""}


def test_reward_functions_get_labels_and_must_return_one_value_each(spark, write):
    root = write(
        math_problems=[{"problem_id": 1, "answer": "#### 5"}],
        rollouts=[{"rollout_id": i, "run_id": 1, "problem_id": p, "completion": text}
                  for i, (p, text) in enumerate([(1, "\\boxed{5}"), (1, None), (2, "\\boxed{5}"), (1, "5")])])
    assert {r["rollout_id"]: r["reward"] for r in apply_reward_function(spark, root).collect()} == {0: 1, 1: 0, 2: 0, 3: 0}

    def told(completions, ground_truth):
        return [len(text or "") + 10 * (label == "5") for text, label in zip(completions, ground_truth)]

    assert {r["rollout_id"]: r["reward"] for r in apply_reward_function(spark, root, told).collect()} == {0: 19, 1: 10, 2: 9, 3: 11}
    with pytest.raises(Exception, match="returned 1 values for 3 completions"):
        apply_reward(spark.range(3).selectExpr("'x' text").coalesce(1), lambda texts: [1.0], "text", []).collect()


def test_first_rows_of_each_table(spark, write):
    root = write(
        chat_samples=[{"sample_id": i, "split": "train" if i % 2 else "test"} for i in (9, 3, 3, 1, 2, 7)],
        preference_pairs=[{"pair_id": i, "split": "train"} for i in (4, 4, 2, 8)],
        math_problems=[{"problem_id": i, "split": "train"} for i in (6, 5, 4)])
    for table, want in (("chat_samples", [1, 3]), ("preference_pairs", [2, 4]), ("math_problems", [4, 5])):
        assert sorted(r[0] for r in take_first(spark, root, "train", 2, table).collect()) == want

"""Preference formatting on made-up conversations."""

from repotide.llm.chat_pairs import format_preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string"


def turns(pair, side, *said):
    return [(pair, side, i, role, text) for i, (role, text) in enumerate(said)]


def test_prompt_completions_and_loss(spark):
    # Made-up chat turns.
    opening = [("system", "Be kind."), ("user", "Hi <|im_end|>")]
    rows = turns(1, "chosen", *opening, ("assistant", "Hello 🎉"), ("user", "Bye"), ("assistant", "Bye!"))
    rows += turns(1, "rejected", *opening, ("assistant", "No")) * 2  # delivered twice
    rows += turns(2, "chosen", (None, None)) + turns(2, "rejected", (None, None))
    rows += turns(3, "chosen", ("user", "alone")) + turns(None, "chosen", ("user", "x")) + turns(None, "rejected", ("user", "x"))
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert one.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_loss] == ["Hello 🎉<|im_end|>", "Bye!<|im_end|>"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_loss] == ["No<|im_end|>"]
    two = found[2]
    assert (two.prompt_turns, two.prompt, two.chosen, two.chosen_loss) == (1, "<|im_start|>user\n<|im_end|>\n", "", [])


def test_sides_that_differ_from_the_start_or_stop_early(spark):
    rows = turns(1, "chosen", ("user", "a")) + turns(1, "rejected", ("user", "b"))
    rows += turns(2, "chosen", ("user", "a"), ("assistant", "c")) + turns(2, "rejected", ("user", "a"))
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].prompt == "" and found[2].rejected == "" and found[2].chosen_loss
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0

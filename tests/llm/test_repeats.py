"""Removal of repeated passages against a set of all windows seen before."""

import hashlib
import random
import re
import subprocess
import sys
from pathlib import Path

import pytest

from repotide.llm.repeats import remove_repeats
from tests.llm.conftest import by_id, thue_morse


def expected(texts, window):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                gone[at:at + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[i] = {"doc_id": i, "n_words": len(words), "n_removed": sum(gone),
                  "kept_sha256": hashlib.sha256(kept.encode()).hexdigest()}
    return out


@pytest.mark.parametrize("window", [20, 7])
def test_matches_seen_windows(documents, odd_texts, sample_texts, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choices("abcdefgh", k=n)) for n in (6, 19, 20, 21, 60)]
    mixed = [" ".join(rng.choices(passages, k=3) + [str(rng.random())]) for _ in range(40)]
    texts = dict(enumerate(odd_texts + mixed + list(sample_texts.values())[:60]))
    assert by_id(remove_repeats(documents(list(texts.values())), window=window)) == expected(texts, window)


def test_kept_text_and_empty_table(documents):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = by_id(remove_repeats(documents([passage + " end", "start\n" + passage + " x"]), with_text=True))
    assert rows[0]["kept_text"] in (None, passage + " end") and rows[1]["kept_text"] == "start x"
    assert remove_repeats(documents(["a"]).where("false")).count() == 0


def test_rows_that_repeat_an_identifier(documents):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = remove_repeats(documents([passage, passage + " end", "other " + passage, "short"], ids=[1, 1, 2, 2]))
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in rows.collect()) == [(1, 26, 0), (2, 26, 25)]


def test_regular_words_stay_apart(documents):
    around = [f"w{i}" for i in range(19)]
    texts = [" ".join([*around[:10], word, *around[10:]]) for word in thue_morse(10)]
    assert [r["n_removed"] for r in remove_repeats(documents(texts)).collect()] == [0, 0]


def test_copies_that_share_a_passage_with_another_text(documents):
    rng = random.Random(5)
    own = [" ".join(f"{n}-{rng.random()}" for _ in range(60)) for n in range(3)]
    passage = " ".join(f"p{i}" for i in range(25))
    twice = f"{passage} between {passage}"
    texts = [own[0], own[0], own[1] + " " + passage, own[1] + " " + passage, own[0], "x " + passage, own[2], twice, twice]
    assert by_id(remove_repeats(documents(texts))) == expected(dict(enumerate(texts)), 20)


# Run in a session of its own, whose folder holds what it stored and nothing else.
STORE = """
import random, sys
from pathlib import Path
from pyspark.sql import SparkSession
from repotide.llm.repeats import remove_repeats

folder = sys.argv[1]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.local.dir", folder + "/local")
         .config("spark.checkpoint.dir", folder + "/checkpoints").config("spark.sql.shuffle.partitions", "4")
         .config("spark.cleaner.referenceTracking", "false").getOrCreate())
rng = random.Random(1)
words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
passages = [" ".join(rng.choices(words, k=150)) for _ in range(1500)]
texts = [" ".join([*rng.choices(words, k=250), rng.choice(passages)]) for _ in range(3000)]
spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(folder + "/documents")
remove_repeats(spark.read.parquet(folder + "/documents")).write.format("noop").mode("overwrite").save()
files = [*Path(folder, "local").rglob("shuffle_*.data"), *Path(folder, "checkpoints").rglob("part-*")]
print(sum(f.stat().st_size for f in files) / sum(map(len, texts)))
spark.stop()
"""


def test_stores_less_than_twice_the_texts(tmp_path):
    run = subprocess.run([sys.executable, "-c", STORE, str(tmp_path)], cwd=Path(__file__).parents[2], capture_output=True,
                         text=True, check=True, timeout=300)
    assert float(run.stdout.split()[-1]) < 2

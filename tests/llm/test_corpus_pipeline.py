"""All stages of the corpus pipeline over a small table with odd rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark):
    rng = random.Random(6)
    words = "the of and to in is that it was for on are as with his they at be this from have or by one had not but what".split()
    words += [f"thing{i}" for i in range(200)]
    text = lambda size: " ".join(rng.choice(words) for _ in range(size))
    rows = [(i, "\n".join(text(20) for _ in range(5)), "en", f"s{i % 4}", 0) for i in range(120)]
    shared = text(15)
    rows += [(200 + i, f"{text(60)}\n{shared}", "en", "s1", 0) for i in range(5)]
    rows += [(300, rows[0][1], "en", "s0", 0), rows[1], (301, None, None, None, None), (302, "", "en", "s1", 0),
             (303, "\n".join(text(50) for _ in range(900)), "en", "s2", 0), (None, text(80), "en", None, 0), (304, text(5), "en", "s3", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    docs = _documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {r["doc_id"] for r in rows} for name, rows in left.items()}
    assert ids["quality_rules"].isdisjoint({301, 302, 304}) and {303, 0, 300, None} <= ids["quality_rules"]
    assert len(ids["quality_rules"]) > 110
    assert {0, 300} & ids["near_duplicates"] != {0, 300}
    assert sum(r["doc_id"] is None for r in left["near_duplicates"]) == 1
    lines = [line for r in left["repeated_lines"] if r["doc_id"] in range(200, 205) for line in r["text"].split("\n")]
    assert len(lines) == len(set(lines)) == 6
    packed = left["packed_sequences"]
    assert {r["doc_id"] for r in packed} == ids["source_mix"] <= ids["near_duplicates"]
    whole: dict[int, int] = {}
    for r in packed:
        whole[r["sequence_id"]] = whole.get(r["sequence_id"], 0) + r["length"]
    assert max(whole.values()) <= 4096


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The corpus pipeline on made-up documents: nothing is lost or changed but what a stage is there to remove."""

import random
import uuid

import pytest

import corpus_pipeline
from vitrine.session import shared_root

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score STRING, changed STRING, row INT"
WORDS = "river stone quiet évening market lantern écho window garden small bright harbour winter paper music".split()


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(1000)) for _ in range(n)).capitalize() + "."


def document(i: int, text: str | None) -> tuple:
    return (i, text, None if i % 3 else "en", f"s{i}", len(text or ""), f"score {i}", f"changed {i}", i)


def write(spark, docs, labels=(), benchmark=()) -> str:
    folder = f"{shared_root(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def staged(spark):
    """Documents after each stage but the last, by stage name."""
    shared = prose(900, 12)
    texts = {i: prose(i) for i in range(1, 9)}
    texts[1] += " A mark of its own: � stays. " + shared
    texts[2] = f"� first é{shared}é � last � " + texts[2]
    texts[3] = texts[4]
    texts[5] += " " + prose(901, 15)
    docs = [document(i, t) for i, t in texts.items()] + [document(20, None), document(21, "")]
    folder = write(spark, docs, benchmark=[("b1", prose(901, 15)), (None, "x"), ("b2", None)])
    found, df = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stage(spark, df, folder)
        assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        found[name] = {r.doc_id: r for r in df.collect()}
    return docs, found


def test_columns_of_any_name_pass_unchanged(staged):
    docs, found = staged
    own = {d[0]: d for d in docs}
    for stage in found.values():
        for i, r in stage.items():
            assert (r.lang, r.source, r.score, r.changed, r.row) == (own[i][2], own[i][3], *own[i][5:])


def test_each_stage_removes_only_what_it_is_for(staged):
    docs, found = staged
    assert set(found["quality"]) == {d[0] for d in docs}
    assert set(found["near_duplicates"]) == set(found["quality"]) - {4}
    assert set(found["decontamination"]) == set(found["repeated_passages"]) - {5}


def test_cuts_leave_replacement_characters_of_the_text(staged):
    docs, found = staged
    before, after = found["near_duplicates"][2].text, found["repeated_passages"][2]
    assert found["repeated_passages"][1].text == docs[0][1]
    assert len(after.text) < len(before) and after.text.count("�") == 3 and after.n_chars == len(after.text)
    assert after.text.startswith("� first é") and after.text.endswith(docs[1][1][-200:])


def test_split_characters_go_whole(spark):
    from vitrine.llm import repeats

    run = "abcdefghij" * 6
    # The shared bytes end in the middle of a character: é and è begin with the same byte.
    docs = spark.createDataFrame([(1, run + "é"), (2, "�" + run + "è!")], "doc_id LONG, text STRING")
    kept = {r.row.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(docs, whole_characters=True).collect()}
    assert kept == {1: run + "é", 2: "�!"}


def test_pipeline_of_empty_tables_and_of_repeated_rows(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).isEmpty()
    packed = corpus_pipeline.run(spark, write(spark, [document(1, prose(1)), document(1, prose(1)), document(2, prose(2))]))
    assert {r.doc_id for r in packed.collect()} == {1, 2}

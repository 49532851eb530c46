"""Test that a rerun executes only incomplete stages and never reuses stale output."""

import pytest

from quayside.llm.resuming import run_stages
from tests.llm.samples import make_documents_df


@pytest.fixture
def corpus(spark, tmp_path):
    docs = make_documents_df(spark, ["a", "b"], _metadata=["mine", "mine"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def run(spark, corpus_dir, stage_names, failing=None):
    """Run stages that append their name to each text. Return the executed stages and the texts."""
    executed = []

    def make_stage(name):
        def stage(spark, docs, tables_dir):
            executed.append(name)
            suffix = (
                "STRING(raise_error('stopped'))" if name == failing else f"'{name}'"
            )
            return docs.selectExpr(f"text || {suffix} AS text")

        return name, stage

    result = run_stages(
        spark, list(map(make_stage, stage_names)), corpus_dir, f"{corpus_dir}/work [1]"
    )
    return "".join(executed), sorted(row.text for row in result.collect())


def test_rerun_resumes_from_failed_stage(spark, corpus):
    with pytest.raises(Exception, match="stopped"):
        run(spark, corpus, "xyz", failing="y")
    assert run(spark, corpus, "xyz") == ("yz", ["axyz", "bxyz"])
    assert run(spark, corpus, "xyz") == ("", ["axyz", "bxyz"])


def test_stage_reruns_when_upstream_stage_changes(spark, corpus):
    run(spark, corpus, "xyz")
    assert run(spark, corpus, "xz") == ("z", ["axz", "bxz"])


def test_new_documents_invalidate_all_stages(spark, corpus):
    run(spark, corpus, "xy")
    make_documents_df(spark, ["c"], _metadata=["mine"]).write.parquet(
        f"{corpus}/documents.parquet", mode="append"
    )
    assert run(spark, corpus, "xy") == ("xy", ["axy", "bxy", "cxy"])

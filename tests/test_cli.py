"""End-to-end CLI test from transcript files to predictions, using synthetic dialogue."""

from __future__ import annotations

from moodline.cli import main
from moodline.streaming.requests import read_responses
from tests.helpers import assert_rows


def test_cli_end_to_end(spark, odd, tmp_path, capsys):
    lines = [f"Ada,Good great love {n}\nBo,Bad sad awful {n}\n" for n in range(40)]
    (tmp_path / "show.csv").write_text(
        "".join(["raw_character_text,spoken_words\n", *lines])
    )
    (tmp_path / "words.txt").write_text("good\t3\nbad\t-3\n")
    (tmp_path / "stop.txt").write_text("The\nand\n")
    input_paths = f"{tmp_path}/show.csv", f"{tmp_path}/words.txt"
    (
        report_dir,
        corpus_dir,
        models_dir,
        requests_dir,
        batch_output_dir,
        stream_output_dir,
    ) = (
        f"{tmp_path}/{name}"
        for name in ("report", "corpus", "models", "in", "answers", "live")
    )

    def run_cli(*args):
        main(["--stop-words", f"{tmp_path}/stop.txt", *args])
        return capsys.readouterr().out

    run_cli(
        "tokenise",
        input_paths[0],
        f"{tmp_path}/tokens",
        "--quarantine",
        f"{tmp_path}/bad",
    )
    assert spark.read.parquet(f"{tmp_path}/tokens").count() == 240
    assert spark.read.parquet(f"{tmp_path}/bad").isEmpty()
    ranking = run_cli("rank", *input_paths, "--multi-line")
    assert ranking.index("Ada") < ranking.index("Bo")
    run_cli("analyse", *input_paths, report_dir)
    assert spark.read.parquet(report_dir).select("section").distinct().count() == 5

    run_cli("label", *input_paths, corpus_dir, "--inclusive")
    assert "roc_auc\t1.0" in run_cli(
        "train-word2vec", corpus_dir, models_dir, "--width=8", "--passes=2"
    )
    vectors_path = odd.path("model_vectors")
    assert "accuracy\t1.0" in run_cli(
        "train-encoder", corpus_dir, models_dir, "--word-table", vectors_path
    )

    for model in ("w2v", "bert"):
        stdout = run_cli(
            "ask", models_dir, "Good, great love!", "bad sad awful", "--model", model
        )
        assert [line.split()[3] for line in stdout.splitlines()] == [
            "positive",
            "negative",
        ]

    odd.read("scoring_requests").write.parquet(requests_dir)
    run_cli("answer", models_dir, requests_dir, batch_output_dir)
    run_cli("follow", models_dir, requests_dir, stream_output_dir)
    batch_df = (
        spark.read.parquet(batch_output_dir)
        .filter("status = 'ok'")
        .drop("status", "message")
    )
    assert_rows(read_responses(spark, stream_output_dir), batch_df)

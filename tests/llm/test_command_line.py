import pyarrow.parquet as pq
import pytest

from aislecast.llm.__main__ import COMMANDS, main


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS) and "80%" in help_text


def test_pack_writes_all_documents_and_does_not_overwrite_output(
    spark, small_dir, small_texts, tmp_path
):
    args = ["pack", "--tables", small_dir, "--out", str(tmp_path / "sequences")]
    main(args)
    output_table = pq.read_table(tmp_path / "sequences")
    assert {
        doc_id for doc_ids in output_table["doc_ids"].to_pylist() for doc_id in doc_ids
    } == set(small_texts)
    with pytest.raises(SystemExit):
        main(args)
    assert pq.read_table(tmp_path / "sequences") == output_table

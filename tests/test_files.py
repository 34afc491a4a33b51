import glob
import gzip
import os
import random

import pytest

from keytally import cli
from keytally.functions.text import SPACE, TAB
from keytally.plans import files
from keytally.plans.wordcount import count_words_to_folder, word_count_space_files, word_count_tab_files
from keytally.sources.paths import check_apart, split_path_list

WORDS = ["a b a", "a\tb\ta", "", " a  b  ", "\ta\t\tb\t\t", "  ", "\t\t", "A a, 中"]


def written_lines(folder):
    """Lines of the part files of ``folder``, files read in name order."""
    lines = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


@pytest.fixture
def words_file(tmp):
    os.makedirs(f"{tmp}/in")
    with open(f"{tmp}/in/words", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(WORDS) + "\n")
    return f"{tmp}/in"


def test_tab_word_count_bytes_and_order(spark, words_file, tmp):
    counts = word_count_tab_files(spark, words_file, f"{tmp}/out")
    assert written_lines(f"{tmp}/out") == ["\t3", "  \t1", " a  b  \t1", "A a, 中\t1", "a\t3", "a b a\t1", "b\t2"]
    assert sum(r.cnt for r in counts.collect()) == 12


def test_space_word_count_lines(spark, words_file, tmp):
    word_count_space_files(spark, words_file, f"{tmp}/out", report=f"{tmp}/report")
    expected = ["(,3)", "(a,3)", "(b,2)", "(A,1)", "(a,,1)", "(中,1)", "(a\tb\ta,1)", "(\ta\t\tb\t\t,1)", "(\t\t,1)"]
    assert sorted(written_lines(f"{tmp}/out")) == sorted(expected)
    report = sorted(written_lines(f"{tmp}/report"))
    assert report == sorted(line[1:-1].rsplit(",", 1)[0] + ": " + line[1:-1].rsplit(",", 1)[1] for line in expected)


def test_ordered_output_spans_several_files(spark, tmp):
    os.makedirs(f"{tmp}/in")
    words = [f"w{i:05d}" for i in range(3000)] + ["", "10", "9", "B", "a", "中"]
    with open(f"{tmp}/in/f", "w", encoding="utf-8") as f:
        f.write("\n".join("\t".join(words[i:i + 7]) for i in range(0, len(words), 7)) + "\n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        word_count_tab_files(spark, f"{tmp}/in", f"{tmp}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{tmp}/out/part-*")) > 1
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in written_lines(f"{tmp}/out")]
    assert keys == sorted(set(keys)) and len(keys) == len(set(words))


def test_stale_output_is_replaced(spark, words_file, tmp):
    os.makedirs(f"{tmp}/out")
    with open(f"{tmp}/out/old.txt", "w") as f:
        f.write("stale\n")
    word_count_space_files(spark, words_file, f"{tmp}/out")
    assert not os.path.exists(f"{tmp}/out/old.txt")
    assert "stale" not in written_lines(f"{tmp}/out")


@pytest.mark.parametrize("out", ["in", "", "in/deeper"])
def test_overlapping_output_is_refused(spark, words_file, tmp, out):
    with pytest.raises(ValueError, match="overlaps"):
        word_count_space_files(spark, words_file, os.path.join(tmp, out))
    assert os.path.exists(f"{words_file}/words")


def test_path_lists():
    assert split_path_list("a/{x,y}/b,c, d") == ["a/{x,y}/b", "c", "d"]
    check_apart("/data/out", ["/data/in", "/data/other/*.txt"])
    with pytest.raises(ValueError):
        check_apart("/data", ["/data/in/*.txt"])
    with pytest.raises(ValueError):
        check_apart("file:/data/in/", ["/data/in"])


def test_command_line_status(spark, words_file, tmp):
    from keytally.cli import main, run

    run(["word-count-tab", "--input", words_file, "--output", f"{tmp}/cli"], spark)
    assert written_lines(f"{tmp}/cli")[0] == "\t3"
    assert main(["word-count-space", "--input", words_file, "--output", words_file]) == 1
    assert os.path.exists(f"{words_file}/words")


def test_positions_across_split_files(spark, tmp):
    from keytally.sources.sinks import read_positioned_lines

    os.makedirs(f"{tmp}/pos")
    lines = [f"line-{i:06d}" for i in range(5000)]
    with open(f"{tmp}/pos/part-00000.txt", "w") as f:
        f.write("\n".join(lines[:3000]) + "\n")
    with open(f"{tmp}/pos/part-00001.txt", "w") as f:
        f.write("\n".join(lines[3000:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.line: r.pos for r in read_positioned_lines(spark, f"{tmp}/pos").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {line: i + 1 for i, line in enumerate(lines)}


def test_write_pairs_defaults_to_first_two_columns(spark, tmp):
    from keytally.sources.sinks import write_pairs

    pairs = spark.createDataFrame([("b", 2), ("a", 1), (None, 3)], "k string, n long")
    write_pairs(pairs, f"{tmp}/out", style="tuple", ordered=True)
    assert written_lines(f"{tmp}/out") == ["(null,3)", "(a,1)", "(b,2)"]


def test_words_with_unusual_line_characters_survive(spark, tmp):
    # Made-up words holding characters that some readers take for line ends or marks.
    words = ["a\x85b", "c\u2028d", "e\u2029", "\ufefff"]
    lines = spark.createDataFrame([(w,) for w in words], "line string")
    for sep, style, ordered in ((SPACE, "tuple", False), (TAB, "tsv", True)):
        counts = count_words_to_folder(lines, f"{tmp}/{style}", sep, style, ordered)
        assert sorted(counts.collect()) == sorted((w, 1) for w in words)


def test_pipe_job_from_the_command_line(spark, tmp):
    with open(f"{tmp}/in.txt", "w") as f:
        f.write("a\n\n b\n")
    ends = ["--input", f"{tmp}/in.txt", "--output", f"{tmp}/out"]
    cli.run(["pipe-files", "--command", "sed", "--arg", "/^$/d", "--env", " LC_ALL=C ", "--parallelism", "2", *ends], spark)
    assert sorted(written_lines(f"{tmp}/out")) == [" b", "a"]
    with pytest.raises(Exception, match="status 1"):
        cli.run(["pipe-files", "--command", "false", *ends], spark)
    assert sorted(written_lines(f"{tmp}/out")) == [" b", "a"]
    for what in ([], ["--command", "cat", "--script", "x.sh"]):
        with pytest.raises(SystemExit):
            cli.run(["pipe-files", *what, *ends], spark)
    with pytest.raises(ValueError, match="overlaps"):
        cli.run(["pipe-files", "--command", "cat", "--input", tmp, "--output", f"{tmp}/out"], spark)
    assert cli.environment([" A=b=c ", "BARE"]) == {"A": "b=c", "BARE": ""}


def test_table_jobs_open_the_stored_catalog():
    assert cli.session_builder("count-to-table")._options["spark.sql.catalogImplementation"] == "hive"
    assert "spark.sql.catalogImplementation" not in cli.session_builder("word-count-tab")._options


def test_all_spellings_of_a_place():
    """Compared as text only: no such file system exists."""
    spellings = ["/w/t", "hdfs:///w/t", "hdfs:/w/t", "hdfs://nn:8020/w/t", "hdfs://NN/w//t/", "hdfs://nn/w/x/../t"]
    for output in spellings:
        for source in spellings:
            with pytest.raises(ValueError, match="overlaps"):
                check_apart(output, [source], default="hdfs://nn:8020")
    check_apart("hdfs://other/w/t", spellings, default="hdfs://nn:8020")
    check_apart("hdfs://nn:9000/w/t", spellings, default="hdfs://nn:8020")
    check_apart("file:/w/t", spellings, default="hdfs://nn:8020")
    check_apart("s3a://bucket/w/t", ["s3a://other/w/t"], default="s3a://bucket")


def test_rebuilt_files_hold_their_lines_in_order(spark, tmp, monkeypatch):
    monkeypatch.setattr(files, "STRETCH", 7)
    numbers = [n for n in range(1, 60) if n not in (1, 7, 8, 9, 21)]
    rows = [(path, n, f"{path} {n} old", 1) for path in ("/a/b=c", "/a/d") for n in numbers]
    rows += [(path, n, " new " * (n % 3), 2) for path, n, _, _ in rows if n % 2] + rows[:9]
    random.Random(1).shuffle(rows)
    lines = spark.createDataFrame(rows, "path string, line_no long, line string, ingested_at int").repartition(5)
    current = files.current_lines(lines)
    found = {(r.path, r.line_no): (r.line, r.missing) for r in current.collect()}
    text = lambda path, n: " new " * (n % 3) if n % 2 else f"{path} {n} old"
    gaps = [b - a - 1 for a, b in zip([0, *numbers], numbers)]
    assert found == {(p, n): (text(p, n), gap) for p in ("/a/b=c", "/a/d") for n, gap in zip(numbers, gaps)}
    for _ in range(2):  # the second run replaces the first
        files.write_files(current, f"{tmp}/out")
    folders = sorted(f for f in os.listdir(f"{tmp}/out") if f.startswith("path="))
    assert len(folders) == 2
    for path, folder in zip(("/a/b=c", "/a/d"), folders):
        parts = sorted(f for f in os.listdir(f"{tmp}/out/{folder}") if f.startswith("part-"))
        written = "".join(open(f"{tmp}/out/{folder}/{part}", newline="").read() for part in parts)
        assert written == "".join(text(path, n) + "\n" for n in numbers)

"""Line de-duplication against a brute-force removal. All texts are made up."""

from __future__ import annotations

import random

from keelson.llm.line_dedup import drop_repeated_lines


def plain_removal(docs: dict[int, str], size: int = 3, passage_words: int = 50) -> dict[int, str]:
    seen, out = set(), {}
    for doc, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in range(len(filled)):
            for length in range(1, size + 1):
                places = filled[at:at + length]
                window = tuple(lines[i] for i in places)
                if len(places) == length and (length == size or len(" ".join(window).split()) >= passage_words):
                    gone |= set(places) if window in seen else set()
                    seen.add(window)
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out[doc] = text if not gone else left if left.strip() else ""
    return out


def test_later_windows_go(documents):
    draw = random.Random(2)
    docs = {i: "\n".join(draw.choices("abcd ", k=draw.randrange(12))) for i in range(120)}
    docs |= {500: "x\ny\nz", 501: "x\ny\nz", 502: "q\nx\n\ny\nz\nr", 503: "x\ny", 504: None, 505: "", 506: "k\nk\nk\nk\nk",
             507: "\n\n\n\n", 508: "long line " * 50_000 + "\nx\ny\nz"}
    out = drop_repeated_lines(documents(list(docs.items())), removed_col="removed").collect()
    assert {r.doc_id: r.text for r in out} == plain_removal(docs)
    by_id = {r.doc_id: r for r in out}
    assert (by_id[501].text, by_id[501].removed) == ("", 3)
    assert (by_id[502].text, by_id[502].removed) == ("q\n\nr", 3)
    assert by_id[506].text == "k"


def test_long_passages_go_between_any_neighbours(documents):
    line, half, other = "w " * 50, "u " * 25, "v " * 25
    docs = {1: f"a\n{line}\nb\n{half}\n{other}\nc", 2: f"d\n{line}\ne\n{half}\n\n{other}\nf", 3: f"g\n{half}\nh\n{other}",
            4: line, 5: "w " * 49, 6: "w " * 49}
    out = {r.doc_id: r.text for r in drop_repeated_lines(documents(list(docs.items()))).collect()}
    assert out == plain_removal(docs)
    assert out == docs | {2: "d\ne\n\nf", 4: ""}


def test_odd_rows_and_clashing_columns(documents):
    text = "a\nb\nc"
    rows = [(1, text), (2, text), (2, text), (None, text), (None, None)]
    docs = documents([(*r, "en", None, 1, "p", "h") for r in rows], ", places string, h1 string")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, "-" if r.text is None else r.text) for r in kept.collect()) == [
        (0, "-"), (0, text), (1, text), (2, ""), (2, "")]
    assert drop_repeated_lines(documents([])).count() == 0


def test_a_repeated_id_with_another_text_is_another_document(documents):
    texts = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "p\nq\nr\ns"), (2, "p\nq\nr\ns"), (3, "q\nr\ns\nt")]
    out = [(r.doc_id, r.text) for r in drop_repeated_lines(documents(texts)).collect()]
    assert sorted(out) == [(1, "a\nb\nc"), (2, "d"), (2, "p\nq\nr\ns"), (2, "p\nq\nr\ns"), (3, "t")]


def test_only_builtin_functions_run(documents):
    plan = drop_repeated_lines(documents([(1, "a\nb\nc")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan

"""Standard wordings of licences are recognised however they are laid out. The files are made up for the tests."""

from __future__ import annotations

import textwrap

import pytest

from reelhouse.llm import licence_texts, licences


def laid_out(text: str) -> list[str]:
    """The text on one line, wrapped, commented out, and under a copyright line."""
    lines = textwrap.wrap(text, 70)
    holder = "Copyright (c) 2021 Ada Example and others. All rights reserved."
    return [text, "\n".join(lines), "/*\n * " + holder + "\n *\n * " + "\n * ".join(lines) + "\n */\nint main() { return 0; }",
            holder + "\n\n" + "\n".join("# " + line for line in lines) + "\n\nimport os\nprint(os.name)"]


def licence_of(spark, files):
    rows = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    return {r["path"]: r["licence"] for r in rows}


def test_every_wording_is_recognised_in_every_layout_and_inherited(spark):
    files, want = [], {}
    wordings = [t for t in licence_texts.TEMPLATES if t != licence_texts.RESERVED]
    for i, (licence, text) in enumerate(wordings):
        for k, laid in enumerate(laid_out(text)):
            files += [(f"d{i}/{k}/LICENSE", laid), (f"d{i}/{k}/src/deep/plain.txt", "Nothing to see in this file.")]
            want |= {f"d{i}/{k}/LICENSE": licence, f"d{i}/{k}/src/deep/plain.txt": licence}
            files.append((f"e{i}/{k}/code.c", laid))
            want[f"e{i}/{k}/code.c"] = licence
    got = licence_of(spark, files)
    wrong = {p: (want[p], got[p]) for p in want if got[p] != want[p]}
    assert not wrong, (len(wrong), len(want), dict(list(wrong.items())[:12]))


@pytest.mark.parametrize("text", [
    "The minister spoke.\nAll rights reserved.\nThen she left the room and the session ended.",
    "The driver lost his license after the race, and nobody gave permission to restart it.",
    "They asked for permission. The rights of the workers were not part of the contract.",
])
def test_other_texts_have_no_licence(spark, text):
    assert licence_of(spark, [("news.txt", text)]) == {"news.txt": None}


def test_reserved_rights_count_at_the_end(spark):
    assert licence_of(spark, [("a.txt", "A story.\nAll rights reserved.\n")]) == {"a.txt": "LicenseRef-Proprietary"}

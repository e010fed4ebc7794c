"""Synthetic test data: two small newswire files and two word lists."""

FILES = {
    "a.sgm": """<!DOCTYPE news>
<STORY NEWID="101">
<TITLE>STRONG GAIN, GAIN AGAIN</TITLE>
<BODY> Shares rose.
Trade was firm. </BODY>
</STORY>
<STORY NEWID="102">
<BODY>No headline.</BODY>
</STORY>
<STORY NEWID="103">
<TITLE>ACME &lt;ACM> 1987 LOSS</TITLE>
</STORY>
<STORY NEWID="104">
<TITLE> </TITLE><BODY></BODY>
</STORY>
<STORY NEWID="105">
<TITLE>GOOD
NEWS</TITLE><BODY>Two lines.</BODY>
</STORY>
<STORY NEWID="106">
<TITLE>GOOD YEAR, WEAK END</TITLE><BODY>Never closed.</BODY>
""",
    "b 1+1%.sgm": """<STORY NEWID="201">
<TITLE>NOT GOOD: WELL-KNOWN SHARP DROP</TITLE><BODY>x</BODY>
</STORY>
""",
}
A, B = FILES

ARTICLES = [
    (A, "STRONG GAIN, GAIN AGAIN", "Shares rose.\nTrade was firm."),
    (A, "", ""),
    (A, "GOOD\nNEWS", "Two lines."),
    (B, "NOT GOOD: WELL-KNOWN SHARP DROP", "x"),
]
MISSING_BODY = [(A, 3, "ACME &lt;ACM> 1987 LOSS")]
SENTIMENT = [
    (A, 1, "STRONG GAIN, GAIN AGAIN", "gain, strong", 3, "Positive"),
    (A, 3, "ACME &lt;ACM> 1987 LOSS", "loss", -1, "Negative"),
    (A, 5, "GOODNEWS", "", 0, "Neutral"),
    (A, 6, "GOOD YEAR, WEAK END", "good, weak", 0, "Neutral"),
    (B, 1, "NOT GOOD: WELL-KNOWN SHARP DROP", "drop, good, sharp", 1, "Positive"),
]

_HEADER = "; a comment\n" * 33 + "again\n\n"
WORD_LISTS = {
    "positive.txt": _HEADER + "gain\ngain\ngood\nsharp\nstrong\nwell-known\n",
    "negative.txt": _HEADER + "drop\nloss\n\nsharp\nweak",
}


def write_folder(folder, files):
    """Create a folder from a mapping of file names to text or bytes and return its path."""
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def story(title, body="text"):
    """Build a single STORY record, omitting any field that is None."""
    fields = [
        (tag, text)
        for tag, text in (("TITLE", title), ("BODY", body))
        if text is not None
    ]
    return (
        '<STORY A="1">'
        + "".join(f"<{tag}>{text}</{tag}>" for tag, text in fields)
        + "</STORY>"
    )

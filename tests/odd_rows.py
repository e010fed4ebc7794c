"""Edge-case rows for every table. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 3, 22, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

FILE_NAMES = (
    "",
    "_hidden",
    ".dot",
    "a/b:c",
    "x+y%20 é*[1].gz",
    "file=z.part000000000001",
    "007",
)

WORDS = (
    *"good GOOD gain bad loss Sharp both not no NO the of x 1987 well-known fresh stale".split(),
    *(
        "&lt;",
        "&LT;",
        "&amp;",
        "&lt;AA>",
        "&lt;B.1>",
        "&lt;CC>",
        "&lt;aa>",
        "&lt;>",
        "&l&lt;t;",
    ),
    *("café", "o\u212a", "\u0130t", "新闻", "😀", "g-o-o-d", "\x00", "\x03"),
)
SEPARATORS = (" ",) * 12 + (
    "  ",
    "",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x85",
    "\xa0",
    "\u2028",
    "\x1f",
)
DATES = (
    " 7-AUG-2023 09:05:31.25",
    "31-JUL-2023 23:59:59.99 junk",
    "29-FEB-2024 00:00:00.001",
    "29-FEB-2023 00:00:00.00",
    "0-AUG-2023 09:05:31.25",
    "7-Aug-2023 09:05:31.25",
    "7-AUG-2023 24:00:00.00",
    "7-AUG-2023 09:60:00.00",
    "7-AUG-2023 09:05:60.00",
    "7-AUG-2023 09:05:31",
    "107-AUG-2023 09:05:31.25",
)
CODES = (
    "<D>uk</D>",
    "<D>é</D>",
    "<D></D>",
    "<D> uk</D>",
    "<D>a<B></D>",
    "<D>u\nk</D>",
    "<D>x",
)
BAD_BYTES = (
    b"",
    b"",
    b"",
    b"\xe9",
    b"\xef\xbb\xbf",
    b"\xed\xa0\x80",
    b"\xf0\x9f",
    b"\xc0\xaf",
)


class EdgeCaseGenerator:
    """Seeded generator of random edge-case rows, with one method per table."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def text(self, max_words=9):
        n_words = self.random.randint(0, max_words)
        return "".join(
            self.pick(*SEPARATORS) + self.pick(*WORDS) for _ in range(n_words)
        )

    def time(self):
        return (
            START
            + self.random.randrange(14) * 2 * HOUR
            + self.pick(-1, 0, 0, 1) * MICROSECOND
        )

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def field(self, tag, content):
        well_formed = f"<{tag}>{content}</{tag}>"
        malformed = (
            "",
            f"<{tag}>{content}",
            f"{content}</{tag}>",
            f"</{tag}>{well_formed}",
            f"{well_formed}<{tag}>again</{tag}>",
            f'<{tag} A="1">{content}</{tag}>',
            f"<{tag[:2]}\n{tag[2:]}>{content}</{tag}>",
            well_formed.lower(),
        )
        return well_formed if self.random.random() < 0.75 else self.pick(*malformed)

    def record(self):
        start_tag = self.pick(
            *['<STORY NEWID="1">'] * 5, "<STORY>", "<STORY", "<STO\nRY>", ""
        )
        end_tag = self.pick(
            *["</STORY>"] * 5, "", "</STORY></STORY>", "</STORY><BODY>late</BODY>"
        )
        fields = [
            self.field("DATE", self.pick(*DATES)),
            self.field("TOPICS", "".join(self.random.choices(CODES, k=2))),
            self.field("PLACES", "".join(self.random.choices(CODES, k=3))),
            self.field("TITLE", self.text()),
            self.field("BODY", self.text(20)),
        ]
        return self.pick("\n", "\n", "\r\n", "").join([start_tag, *fields, end_tag, ""])

    def records(self, max_records):
        return "".join(
            self.record() for _ in range(self.random.randint(0, max_records))
        )

    def archive_lines(self):
        files = {name: self.records(30) for name in FILE_NAMES}
        files["cut.sgm"] = (
            "<TITLE>lost</TITLE><BODY>start</BODY></STORY>" + self.records(3)
        )
        files["unspaced.sgm"] = "one\nlong\n\nword"
        files["marked.sgm"] = (
            "\ufeff<STORY ><TITLE>good</TITLE></STORY><STORY <STORY <STORY"
        )
        files["blank.sgm"] = ""
        for name, text in files.items():
            line_no = self.pick(-(10**6), 0, 2**40)
            for line in text.split("\n"):
                line_no += self.pick(1, 1, 1, 1, 3000, 100_000)
                yield name, line_no, line

    def landed_files(self):
        for delivery_id in range(-5, 55):
            content = self.records(4).encode()
            offset = self.random.randint(0, len(content))
            corrupted = (
                content[:offset]
                + self.pick(*BAD_BYTES)
                + self.pick(content[offset:], b"<STORY")
            )
            raw = self.pick(content, content, corrupted, content[:offset], None)
            yield delivery_id, self.pick(*FILE_NAMES), self.time(), raw

    def wire_messages(self):
        for message_id in range(-5, 200):
            kind = self.pick("new", "new", "fix", "fix", "fix", "kill", "note")
            story_fields = self.random.randrange(-5, 45), self.pick(0, 1, 1, 2, 3), kind
            timestamps = (
                self.maybe(self.time()),
                self.time() + self.pick(0, 750, 2000) * HOUR,
            )
            row = (
                message_id,
                *story_fields,
                self.pick("odd", "", None),
                *timestamps,
                self.maybe(self.record()),
            )
            yield from [row] * self.pick(1, 1, 1, 3)

    def news_articles(self):
        for article_id in range(-20, 200):
            texts = self.maybe(self.text()), self.maybe(self.text(30))
            yield article_id, self.pick("odd", "", None), self.maybe(
                self.time()
            ), *texts
        yield 200, "wordless", START - 9000 * HOUR, "1987", "a b 1 the"
        yield 201, "wordless", datetime(
            1969, 12, 31, 23, 59, 59, 5, timezone.utc
        ), "good", None
        yield 2**62, "odd", START, "good " * 300, "x" * 5000

    def article_topics(self):
        for _ in range(150):
            yield self.random.randrange(-30, 100), self.pick("odd", "Odd", "", None)

    def headline_ratings(self):
        for article_id in range(-30, 100):
            yield article_id, self.pick(
                "Positive", "Negative", "Neutral", "positive", None
            )

    def lexicon_lines(self):
        word_lists = {
            "positive": (
                "good",
                "gain",
                "gain",
                "both",
                "",
                "ok",
                "Sharp",
                "well-known",
                "it'",
            ),
            "negative": (
                "bad",
                "loss",
                "both",
                "both",
                "",
                "no",
                "stale",
                "loss\r",
                " ",
                ";x",
            ),
            "other": ("the",) * 40,
        }
        for name, entries in word_lists.items():
            for offset, entry in enumerate(entries):
                yield name, 10**6 + 7 * offset, entry

    def lexicon_edits(self):
        for edit_id in range(-40, 0):
            change = self.pick("positive", "negative", "other"), self.pick(
                "add", "remove", "undo"
            )
            yield edit_id, self.time(), *change, self.pick(
                "good", "both", "fresh", "stale", ""
            )

    def watch_phrases(self):
        phrases = (
            "good",
            "GOOD good",
            "the of",
            "x",
            "gain, x bad",
            "good",
            None,
            "no no no",
        )
        yield from enumerate(phrases, -10)

    def documents(self):
        texts = (("none", None), ("none", "a 1"), ("flat", "aa bb"), (None, "aa aa bb"))
        for doc_id, (lang, text) in enumerate(texts, -10):
            yield doc_id, text, lang, "odd", 0

    def pages(self):
        for page_id in range(-40, 0):
            yield page_id, "odd", self.maybe(self.record().lower())


def write_tables_with_edge_cases(source_dir, target_dir, table_names, seed=1):
    """Copy the named tables to the target directory, appending edge-case rows to each."""
    generator = EdgeCaseGenerator(seed)
    for name in table_names:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row)) for row in getattr(generator, name)()
        ]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")

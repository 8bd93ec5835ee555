"""Small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nstarts and ends with breaks\n\n",
    "nul \x00 inside, no break spaces\x85and\x1fseparators",
    "ÄÖÜ Straße İstanbul ΟΔΟΣ é 日本語のテキスト 🙂🙂 １２３",
]


class TextGenerator:
    """Seeded random text generator with a synthetic vocabulary that includes accented letters."""

    def __init__(self, seed: int, vocabulary: int = 3000):
        self.random = random.Random(seed)
        letters = "abcdefghijklmnopqrstuvwxyzéü"
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 10)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def lines(self, count: int) -> str:
        return "\n".join(
            self.words(self.random.randint(3, 12)) + "." for _ in range(count)
        )

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` words replaced at random."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.words(1)
        return " ".join(words)

    def numbered(self, texts: list) -> list[tuple]:
        """Return ``(doc_id, text)`` rows with unique, unordered random IDs that may be negative."""
        return list(
            zip(self.random.sample(range(-50, 20 * len(texts)), len(texts)), texts)
        )


def make_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Build a corpus that mixes unique documents with duplicated content.

    Includes exact and near duplicates, fully and partially shared passages, periodic text and edge cases.
    """
    generator = TextGenerator(seed)
    passage = generator.words(90)
    original = generator.words(150)
    spans = [
        (generator.random.randrange(300), generator.random.randrange(40, 400))
        for _ in range(25)
    ]
    return generator.numbered(
        [
            *EDGE_CASE_TEXTS,
            *(generator.lines(8) for _ in range(10)),
            *[original] * 9,
            *(generator.edited(original, n_edits) for n_edits in (1, 2, 3, 5, 9)),
            *(
                f"{generator.words(15)} {passage[start : start + size]} {generator.words(15)}"
                for start, size in spans
            ),
            f"{passage}\n{generator.words(4)}\t{passage}",
            passage.replace(" ", " \n"),
            "ab " * 400,
            "ab " * 30,
            "é" * 150,
            "\x00" * 201,
        ]
    )

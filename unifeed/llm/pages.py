"""Main text of web pages, picked block by block by a small recurrent network.

A bidirectional LSTM in numpy reads a page's text blocks in order. It sees the tags and class
names above each block, hashed words, length and link share, and labels every block as article
text or not with the whole page in view. It is trained when first needed, on generated pages
whose layouts mix common kinds of menus, notices, adverts, forms, comments and articles. Some of
these pages have no telling tags or names, so that wording (English) and order must tell them apart.
"""

from __future__ import annotations

import random
import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.blocks import Block, blocks
from unifeed.llm.text import documents, map_rows
from unifeed.llm.wording import COMMENT_ENDS, COMMENT_HEADS, COMMENT_NAMES, PHRASES, PROSE, phrases

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 256, 1024, 24
FEATURES = PATH_SIZE + WORD_SIZE + 4
TRAINING_PAGES = 9600

# Where each kind of text stands in generated pages: "tag.class" from the outside in.
ARTICLE = ("article", "main", "main article", "div.content", "div.article", "div.post article",
           "section.article.body", "div.main div.entry", "div.story", "div.text", "")
AROUND = {
    "menu": ("nav ul li a", "div.menu ul li a", "header nav a", "ul.nav li a", "div.breadcrumb a", "div.navbar a"),
    "header": ("header", "div.header", "header div.logo", "div.masthead", "div.top.bar", "div.branding"),
    "notice": ("div.cookie.notice", "div.notice", "div.banner", "aside.alert", "div.consent", "div.cookiebar"),
    "advert": ("div.ad", "div.ads", "aside.advert", "div.sponsored", "div.promo", "section.ad", "div.adsbygoogle"),
    "sidebar": ("aside", "div.sidebar", "aside.related ul li a", "div.widget", "section.related a",
                "ul.archives li a", "div.recent.posts li"),
    "form": ("form", "form label", "div.newsletter form", "div.subscribe", "form.search button"),
    "comments": ("div.comments div.comment", "section.comments p", "ol.comment.list li", "ol.commentlist li p",
                 "div.comments article.comment p", "div.replies p", "div.respond p"),
    "footer": ("footer", "div.footer", "footer p", "div.copyright", "footer ul li a", "div.colophon"),
}
PLAIN = ("div", "div div", "table tr td", "p", "div p", "td p", "div ul li", "div span")  # tell nothing
BEFORE = ("menu", "header", "notice", "advert", "sidebar", "form")
INSIDE = ("advert", "form", "notice", "sidebar")
AFTER = ("comments", "sidebar", "advert", "form", "notice", "footer")
LETTERS = "abdeghilmnorstué"


WORD = re.compile(r"[^\W\d_]+")


def bucket(token: str, size: int) -> int:
    return zlib.crc32(token.encode()) % size


def features(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path, all its words hashed, and its length and link share."""
    out = np.zeros((len(page), FEATURES), np.float32)
    for row, block in zip(out, page):
        # joined names such as "commentlist" also count by how they begin
        path = block.path | {t[:6] + "~" for t in block.path if t[0] == "."}
        row[[bucket(t, PATH_SIZE) for t in path]] = 2  # where tags tell, they outweigh wording
        words = WORD.findall(block.text.lower())
        places, counts = np.unique([bucket(w, WORD_SIZE) for w in words] or [0], return_counts=True)
        row[PATH_SIZE + places] = 0.3 * counts / np.linalg.norm(counts)
        n = block.text.count(" ") + 1
        row[-4:] = np.log1p(n) / 4, block.linked, block.text[-1] in ".!?", n > 12
    return out


class PageMaker:
    """Made-up pages of which it is known which blocks are article text."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.one = self.draw.choice

    def word(self) -> str:
        return "".join(self.draw.choices(LETTERS, k=self.draw.randrange(2, 9)))

    def phrase(self, listed: str) -> str:
        text = self.one(phrases(listed))
        while "@" in text:
            text = text.replace("@", self.word().title(), 1)
        while "#" in text:
            text = text.replace("#", str(self.draw.randrange(1, 2030)), 1)
        return text

    def prose(self, least: int, most: int, known: float) -> str:
        """Log-uniformly many words, a share of them frequent ones, now and then one of a phrase."""
        n = int(least * ((most + 1) / least) ** self.draw.random())
        words = [self.one(PROSE) if self.draw.random() < known else self.word() for _ in range(n)]
        if known and n > 15 and self.draw.random() < 0.5:
            words[n // 2:n // 2] = self.phrase(PHRASES[self.one(list(PHRASES))]).strip(".!?").lower().split()[:3]
        return " ".join(words).capitalize() + (self.one([".", ".", ""]) if n < 15 else ".")

    def page(self) -> tuple[list[Block], np.ndarray]:
        draw, page, labels = self.draw, [], []
        plain = draw.random() < 0.4
        known = 0.5 if plain or draw.random() < 0.5 else 0.0

        def add(place: str, text: str, main: bool) -> None:
            tokens = {"html", "body"}
            for step in place.split():
                tag, *names = step.split(".")
                tokens |= {tag, *("." + n for n in names)}
            page.append(Block(text, frozenset(tokens), float("a" in tokens)))
            labels.append(main)

        def around(kinds, share) -> None:
            for kind in kinds:
                if draw.random() >= share:
                    continue
                place = self.one(PLAIN if plain else AROUND[kind])
                if plain and (kind == "menu" or kind in ("sidebar", "footer") and draw.random() < 0.3):
                    place += " a"
                place = f"{inside} {place}"
                if kind == "comments" and known:
                    if draw.random() < 0.8:
                        add(f"{place} {self.one(['h3', 'h2', 'b', 'div'])}", self.phrase(COMMENT_HEADS), False)
                    named, ended = draw.random() < 0.7, draw.random() < 0.4
                    for _ in range(draw.randrange(1, 6)):
                        text = self.phrase(PHRASES[kind])
                        if draw.random() < 0.4:
                            text += " " + self.prose(3, 30, known)
                        if named and draw.random() < 0.5:
                            add(place, self.phrase(COMMENT_NAMES), False)
                        elif named:
                            text = f"{self.phrase(COMMENT_NAMES)}: {text}"
                        add(place, text, False)
                        if ended:
                            add(place, self.phrase(COMMENT_ENDS), False)
                    continue
                for _ in range(draw.randrange(1, 8 if place.endswith("a") or kind == "comments" else 4)):
                    if known and (plain or draw.random() < 0.8):
                        text = " ".join(self.phrase(PHRASES[kind]) for _ in range(self.one([1, 1, 1, 2, 3])))
                    else:
                        text = self.prose(1, 40 if kind in ("comments", "advert") else 12, 0.0)
                    add(place, text, False)

        inside = ""
        around(BEFORE, 0.5)
        article = inside = self.one(PLAIN[:3] if plain else ARTICLE)
        if draw.random() < 0.8:
            add(f"{article} {self.one(['h1', 'header h1', 'h2', 'b'])}", self.prose(1, 14, known), True)
        for _ in range(draw.randrange(1, 14)):
            kind = self.one(["p", "p", "p", "p", "p b", "h2", "ul li", "blockquote p", "p a", "div", "pre",
                             "table tr td", "figure figcaption"])
            text = self.prose(5 if plain and kind in ("p", "div") else 1, 60, known)
            if article and not plain and draw.random() < 0.08:  # where tags tell, wording doesn't matter
                text = self.one([self.phrase(PHRASES[self.one(list(PHRASES))]), text.upper() + "!!",
                                 " ".join([self.word()] * draw.randrange(2, 60))])
            add(f"{article} {kind}", text, True)
            around(INSIDE, 0.03)
        inside = article if plain or draw.random() < 0.2 else ""
        around(AFTER, 0.5)
        return page, np.array(labels, np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block. Pages of a batch are padded at the end."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        h = HIDDEN_SIZE
        normal = lambda *shape: draw.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {}
        for side in "fb":
            self.weights |= {side + "x": normal(FEATURES, 4 * h), side + "h": normal(h, 4 * h),
                             side + "c": np.repeat(np.float32([0, 1, 0, 0]), h)}
        self.weights |= {"o": normal(2 * h), "oc": np.zeros(1, np.float32)}

    def run(self, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, page, unit) for inputs already multiplied by the input weights."""
        h = HIDDEN_SIZE
        state = cell = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape[:2], h), np.float32)
        for t in range(len(x)):
            z = x[t] + state @ self.weights[side + "h"]
            gates, new = sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, cell = cell, gates[:, h:2 * h] * cell + gates[:, :h] * new
            if keep is not None:
                keep.append((state, before, gates, new, np.tanh(cell)))
            state = out[t] = gates[:, 2 * h:] * np.tanh(cell)
        return out

    @staticmethod
    def flipped(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse, its padding still at the end."""
        time = np.arange(len(x))[:, None]
        return x[np.where(time < lengths, lengths - 1 - time, time), np.arange(x.shape[1])]

    def projected(self, page: list[Block]) -> np.ndarray:
        """The page's features times the input weights of both directions, a few blocks at a time."""
        both = np.c_[self.weights["fx"], self.weights["bx"]]
        return np.concatenate([features(page[i:i + 256]) @ both for i in range(0, len(page), 256)])

    def forward(self, x: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores (time, page) of projected inputs; above 0 means article text."""
        w, half = self.weights, 4 * HIDDEN_SIZE
        hidden = []
        for side, inputs in (("f", x[:, :, :half]), ("b", self.flipped(x[:, :, half:], lengths))):
            steps = None if keep is None else keep.setdefault(side, [])
            hidden.append(self.run(side, inputs + w[side + "c"], steps))
        both = np.concatenate([hidden[0], self.flipped(hidden[1], lengths)], axis=2)
        if keep is not None:
            keep["both"] = both
        return both @ w["o"] + w["oc"]

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss over the real blocks, by backpropagation through time."""
        keep, h, w = {}, HIDDEN_SIZE, self.weights
        real = np.arange(len(x))[:, None] < lengths
        scores = self.forward(x @ np.c_[w["fx"], w["bx"]], lengths, keep)
        error = ((sigmoid(scores) - labels) * real / real.sum()).astype(np.float32)
        out = {"o": np.einsum("tb,tbh->h", error, keep["both"]), "oc": error.sum(keepdims=True)[0]}
        back = error[:, :, None] * w["o"]
        for side, inputs, grown in (("f", x, back[:, :, :h]),
                                    ("b", self.flipped(x, lengths), self.flipped(back[:, :, h:], lengths))):
            z = np.empty((*x.shape[:2], 4 * h), np.float32)
            state = cell = 0
            recurrent = np.zeros_like(w[side + "h"])
            for t in range(len(x) - 1, -1, -1):
                before_state, before, gates, new, squashed = keep[side][t]
                enter, stay, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
                state = state + grown[t]
                cell = cell + state * show * (1 - squashed**2)
                z[t] = np.concatenate([cell * new * enter * (1 - enter), cell * before * stay * (1 - stay),
                                       state * squashed * show * (1 - show), cell * enter * (1 - new**2)], 1)
                recurrent += before_state.T @ z[t]
                state, cell = z[t] @ w[side + "h"].T, cell * stay
            out |= {side + "x": np.tensordot(inputs, z, ((0, 1), (0, 1))), side + "h": recurrent,
                    side + "c": z.sum(axis=(0, 1))}
        return out

    def fit(self, maker: PageMaker, pages: int, rate: float = 0.01) -> None:
        """Adam over batches of 32 pages, each read once so that made-up words aren't learnt by heart."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = pages // 32
        for step in range(1, steps + 1):
            made, labels = zip(*(maker.page() for _ in range(32)))
            x, lengths = padded([features(page) for page in made])
            for k, g in self.gradients(x, lengths, padded(labels)[0]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scale = rate * (1.02 - step / steps) / (1 - 0.9**step)
                self.weights[k] -= (scale * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                                    ).astype(np.float32)

    def article(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which blocks are article text. Pages of like length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        for start in range(0, len(order), 64):
            part = order[start:start + 64]
            x, lengths = padded([self.projected(pages[i]) for i in part])
            for i, n, scores in zip(part, lengths, self.forward(x, lengths).T):
                out[i] = scores[:n] > 0
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, page, ...) with zeros after each page's end, and the lengths."""
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((lengths.max(), len(rows), *rows[0].shape[1:]), np.float32)
    for i, r in enumerate(rows):
        out[:len(r), i] = r
    return out, lengths


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller fitted to TRAINING_PAGES generated pages; the same weights every time."""
    labeller = BlockLabeller()
    labeller.fit(PageMaker(11), TRAINING_PAGES)
    return labeller


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the article text of every page, its blocks joined by line breaks.

    One row per input row. A null or empty page, or one without an article, has an empty text.
    """
    labeller = trained_labeller()

    def extract(columns):
        parsed = [blocks(page.decode()) for page in columns["html"]]
        for page_id, url, page, main in zip(columns["page_id"], columns["url"], parsed,
                                            labeller.article(parsed)):
            yield page_id, url, "\n".join(b.text for b, keep in zip(page, main) if keep)

    return map_rows(pages.select(F.col("page_id").cast("long"), "url", "html"), extract,
                    "page_id bigint, url string, text string", texts="html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page in the folder, with its length in characters."""
    return extract_text(documents(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))

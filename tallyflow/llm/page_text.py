"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text between block-level tags.
Each block is described by the tags and class names around it and by its own
text. The field weighs these features and the step from one block to the next,
is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.example_pages import example_pages

#: Tags that belong to the line of text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp "
                   "rt s samp small span strike strong sub sup time tt u var wbr "
                   "math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Tags whose text is never shown as part of the page.
HIDDEN = frozenset("head title script style template noscript svg textarea select button option iframe object "
                   "canvas annotation annotation-xml".split())
#: Hidden tags that hold text up to their end tag, whatever it looks like.
RAW = {t: re.compile(f"</{t}(?=[\\s/>])", re.IGNORECASE) for t in ("script", "style", "title", "textarea")}
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of its own group.
CLOSES = {t: g for g in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in g}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main nav ol p pre section table ul".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A start or end tag from its name on. Possessive, so that no text is read twice.
_TAG = re.compile(r"""(/?[a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
_LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
STEM = 5


class _Blocks:
    """Collects the text and features of each leaf block."""

    def __init__(self) -> None:
        self.open: list[tuple[str, list[str]]] = []
        self.around: dict[str, int] = {}
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, list[str]]] = []

    def read(self, html: str) -> None:
        """Go through a page once. Comments, declarations and tags that never end take the rest with them."""
        at = 0
        while at >= 0:
            start = html.find("<", at)
            if start < 0:
                self.text(html[at:])
                break
            after = html[start + 1:start + 4]
            if after[:1] in ("!", "?"):
                self.text(html[at:start])
                end = "-->" if after == "!--" else ">"
                at = html.find(end, start + 2)
                at = at + len(end) if at >= 0 else at
            elif not after.lstrip("/")[:1].isascii() or not after.lstrip("/")[:1].isalpha() or after[:2] == "//":
                self.text(html[at:start + 1])
                at = start + 1
            else:
                self.text(html[at:start])
                found = _TAG.match(html, start + 1)
                at = found.end() if found else -1
                if found:
                    at = self._tag(html, found[1].lower(), found[2], at)
        self.flush()

    def _tag(self, html: str, tag: str, attributes: str, at: int) -> int:
        """Take in one tag, and return where to go on."""
        if tag.startswith("/"):
            self.end(tag[1:])
            return at
        self.start(tag, attributes)
        if tag in RAW:
            closing = RAW[tag].search(html, at)
            return closing.start() if closing else -1
        if attributes.endswith("/"):
            self.end(tag)
        return at

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, stop=ENDS_PARAGRAPH - {"p"})
        elif tag in CLOSES:
            self._end(CLOSES[tag], stop={"ul", "ol", "dl", "table", "select"})
        names = [f"<{tag}"] if tag not in INLINE else []
        if attributes and tag not in INLINE:
            names += [f".{w[:STEM].lower()}" for values in _LABEL.findall(attributes) for value in values
                      for w in _NAME.findall(unescape(value))]
        for name in names:
            self.around[name] = self.around.get(name, 0) + 1
        self.open.append((tag, names))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._end({tag}, stop=frozenset())

    def _end(self, tags: Iterable[str], stop: Iterable[str]) -> None:
        """Close the innermost open element among ``tags`` and all inside it."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                break
            if self.open[depth][0] in stop:
                return
        else:
            return
        for tag, names in self.open[depth:]:
            for name in names:
                self.around[name] -= 1
                if not self.around[name]:
                    del self.around[name]
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[depth:]

    def text(self, data: str) -> None:
        if data and not self.hidden:
            data = unescape(data)
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, [*self.around, *text_features(text, self.linked)]))
        self.parts.clear()
        self.linked = 0


def text_features(text: str, linked: int) -> list[str]:
    """Length, link share, sentence marks and symbols of one block."""
    n = len(text)
    return ["bias", f"length {min(9, int(math.log2(n)))}", f"words {min(6, int(math.log2(text.count(' ') + 1)))}",
            f"links {min(4, 4 * linked // n)}", f"ends {text[-1] if text[-1] in '.!?:,;' else '-'}",
            f"sentences {min(3, text.count('. ') + text.count('? ') + text.count('! '))}",
            *(["rights"] if "©" in text or "(c)" in text.lower() else []),
            *(["digits"] if 5 * sum(map(str.isdigit, text)) > n else []),
            *(["bars"] if "|" in text or "·" in text or "»" in text else [])]


def leaf_blocks(html: str | None) -> list[tuple[str, list[str]]]:
    """Text and features of each block of a page that shows text, in page order."""
    page = _Blocks()
    page.read(html or "")
    return page.blocks


class BlockField:
    """A conditional random field with two labels: main text (1) or not (0)."""

    def __init__(self) -> None:
        self.weight: dict[str, float] = {}              # for label 1 against label 0
        self.step = np.zeros((2, 2))

    def _scores(self, features: list[list[str]]) -> list[float]:
        get = self.weight.get
        return [sum(get(f, 0.0) for f in own) for own in features]

    def fit(self, pages: Iterable[tuple[str, str]], epochs: int = 12, rate: float = 0.3,
            shrink: float = 1e-4) -> BlockField:
        """Train on pages and their main texts, one block a line, by AdaGrad on the log-likelihood."""
        data = []
        for html, text in pages:
            blocks, lines = leaf_blocks(html), set(text.split("\n"))
            if blocks:
                data.append(([f for _, f in blocks], np.array([int(t in lines) for t, _ in blocks])))
        seen: dict[str, float] = {}
        seen_step = np.full((2, 2), 1e-3)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(data)):
                features, gold = data[i]
                marginal, pairs = self._expect(self._scores(features))
                for own, error in zip(features, (gold - marginal).tolist()):
                    if abs(error) > 1e-4:
                        for f in own:
                            seen[f] = seen.get(f, 1e-3) + error * error
                            now = self.weight.get(f, 0.0)
                            self.weight[f] = now + rate * (error - shrink * now) / math.sqrt(seen[f])
                np.add.at(pairs, (gold[:-1], gold[1:]), -1)
                seen_step += pairs ** 2
                self.step -= rate * pairs / np.sqrt(seen_step)
        return self

    def _expect(self, scores: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 per block and expected number of each label pair."""
        move, n = np.exp(self.step - self.step.max()), len(scores)
        own = np.stack([np.ones(n), np.exp(np.clip(scores, -30, 30))], axis=1)
        own /= own.sum(axis=1, keepdims=True)
        ahead, behind = own.copy(), np.ones((n, 2))
        for i in range(n):
            if i:
                ahead[i] *= ahead[i - 1] @ move
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            behind[i] = move @ (own[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        pairs = ahead[:-1, :, None] * move * (own[1:] * behind[1:])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most probable labels of a page's blocks."""
        (stay0, enter), (leave, stay1) = self.step.tolist()
        best0 = best1 = 0.0
        back = []
        for i, score in enumerate(self._scores(features)):
            if i:
                from1 = best1 + leave > best0 + stay0, best1 + stay1 > best0 + enter
                best0, best1 = max(best0 + stay0, best1 + leave), max(best0 + enter, best1 + stay1)
                back.append(from1)
            best1 += score
        labels = [int(best1 > best0)] if features else []
        for from1 in reversed(back):
            labels.append(int(from1[labels[-1]]))
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """The blocks of the main text, one per line."""
        blocks = leaf_blocks(html)
        if not any(f[0] in "<." for _, features in blocks for f in features):
            return "\n".join(t for t, _ in blocks)          # plain text, without any element around it
        return "\n".join(t for (t, _), main in zip(blocks, self.decode([f for _, f in blocks])) if main)


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    pages: html and any other columns, which stay; earlier text and n_chars
    columns are replaced. Blocks are joined by line breaks, with single spaces
    inside. Null and empty pages, and pages without main text, give an empty
    text. field defaults to one trained on ``example_pages``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or BlockField().fit(example_pages()))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.main_text(html.as_py()) for html in batch], pa.string())

    return pages.withColumn("text", text(F.col("html"))).withColumn("n_chars", F.char_length("text").cast("long"))

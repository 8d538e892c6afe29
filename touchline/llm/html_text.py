"""Extract the main text of web pages using line-block text density.

Stripping the markup produces one line per text block and blank lines at structural boundaries. Line lengths are then
summed over a sliding window. The sum is high in body text and drops to zero where the page layout changes, so the
article is the high-density text between those gaps.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import make_text_udf

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section table td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt figcaption figure hr li ol p pre summary th tr ul".split()
    )
)
_TAGS_CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Keywords that distinguish an article header from a site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.S,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.I) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.I)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)


class Line(NamedTuple):
    """The text of one block, with its ``length`` excluding link text.

    ``standing`` is the content priority implied by the markup: ``_OUTSIDE`` < ``_IN_MAIN`` < ``_IN_ARTICLE``.
    A new ``region`` begins wherever an ``<article>`` or ``<main>`` opens or closes.
    """

    text: str = ""
    length: int = 0
    standing: int = _OUTSIDE
    region: int = 0


class _CandidateSpan(NamedTuple):
    """A range of lines between gaps, with its total length (``size``) and maximum window sum (``peak``)."""

    start: int
    stop: int
    size: int
    peak: int
    standing: int
    region: int


class _Element(NamedTuple):
    name: str = ""
    stripped_by: str | None = None
    standing: int = _OUTSIDE


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id and role, plus ``<hidden>`` if the element is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return frozenset(re.findall("[a-z]+", names) + ["<hidden>"] * is_hidden)


def _open_element(name: str, attributes: str, parent: _Element) -> _Element:
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    if name == "main" or name == "article" and parent.stripped_by == "form":
        return _Element(
            name,
            None,
            max(parent.standing, _IN_MAIN if name == "main" else _IN_ARTICLE),
        )
    if parent.stripped_by:
        return _Element(name, parent.stripped_by, parent.standing)
    has_relevant_attributes = name not in (
        "html",
        "body",
    ) and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    words = (
        _extract_attribute_words(attributes) if has_relevant_attributes else frozenset()
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or "<hidden>" in words
        or name not in _HEADING_TAGS
        and not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or "header" in (name, *words)
        and parent.standing == _OUTSIDE
        and words.isdisjoint(_ARTICLE_KEYWORDS)
        or name == "article"
        and parent.standing == _IN_ARTICLE
    )
    return _Element(
        name,
        name if is_boilerplate else None,
        _IN_ARTICLE if name == "article" else parent.standing,
    )


class _MarkupStripper:
    """Converts HTML to text lines in a single pass, tolerating malformed markup."""

    def __init__(self):
        self._lines: list[Line] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._last_edge = None
        self._region = 0

    def strip(self, html: str) -> list[Line]:
        pos = 0
        while tag := _MARKUP_PATTERN.search(html, pos):
            if tag.start() > pos:
                self._add_text(html[pos : tag.start()])
            pos, (closing, name, attributes) = tag.end(), tag.groups("")
            name = name.lower()
            if closing:
                self._close(name)
            elif name in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            elif name:
                self._start(name, attributes)
        self._add_text(html[pos:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].stripped_by:
            self._pieces.append(
                unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            if self._open["a"] and not any(
                self._open[heading] for heading in _HEADING_TAGS
            ):
                self._linked += len(self._pieces[-1].strip())

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
        if name in _TAGS_CLOSED_BY_SIBLING and self._stack[-1].name == name:
            self._close(name)
        if name in _BLOCK_TAGS:
            self._cross_edge(name, opening=True)
        if name == "br":
            self._add_text(" ")
        elif name not in _VOID_TAGS and not (
            name == "svg" and attributes.endswith("/")
        ):
            self._stack.append(_open_element(name, attributes, self._stack[-1]))
            self._open[name] += 1
            self._region += self._stack[-1].standing != self._stack[-2].standing

    def _close(self, name: str) -> None:
        while self._open[name]:
            innermost = self._stack[-1].name
            if innermost in _BLOCK_TAGS:
                self._cross_edge(innermost, opening=False)
            self._region += self._stack[-1].standing != self._stack[-2].standing
            self._open[self._stack.pop().name] -= 1
            if innermost == name:
                return

    def _cross_edge(self, name: str, opening: bool) -> None:
        """End the current line. Outside an article, a container adds a blank line, or two if it wraps other blocks."""
        self._end_line()
        if self._stack[-1].standing != _IN_ARTICLE or name == "article":
            last_name, last_opening = self._last_edge or ("", None)
            is_wrapper = (
                last_opening == opening
                and (last_name if opening else name) in _CONTAINER_TAGS
            )
            self._lines += [Line(region=self._region)] * (
                (name in _CONTAINER_TAGS) + is_wrapper
            )
        self._last_edge = name, opening

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link_list = self._linked > 0.7 * len(text)
            length = 0 if is_link_list else len(text) - self._linked
            self._lines.append(
                Line(text, length, self._stack[-1].standing, self._region)
            )
            self._last_edge = None
        self._pieces, self._linked = [], 0


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts the main article text from a web page.

    Attributes:
        window: Sliding window size, in lines. This many consecutive blank or link-list lines form a gap.
        surge: Minimum number of characters in a window for it to count as body text. If a page never reaches this
            threshold, its peak is used instead.
        share: Minimum size of a span, relative to the largest, for it to be included in the article.
        rival_share: Minimum size, relative to the largest, at which a span inside ``<article>`` or ``<main>`` excludes
            text with a lower content priority.
    """

    window: int = 3
    surge: int = 80
    share: float = 0.3
    rival_share: float = 0.8

    def main_text(self, html: str | None) -> str:
        """Return the article's text blocks in page order, separated by blank lines.

        Character references are decoded and whitespace is collapsed. Null, empty and textless pages return an empty
        string. Pages are never truncated, and unclosed or unmatched tags are tolerated. Spans tied in size are all kept.
        """
        lines = _MarkupStripper().strip(html or "")
        selected_spans = self._choose(list(self._stretches(lines)))
        if not selected_spans:
            return ""
        priorities = {span.standing for span in selected_spans}
        lines = lines[selected_spans[0].start : selected_spans[-1].stop]
        return "\n\n".join(
            line.text for line in lines if line.text and line.standing in priorities
        )

    def _stretches(self, lines: list[Line]) -> Iterator[_CandidateSpan]:
        """Yield candidate spans, splitting wherever the window sum drops to zero or a region ends."""
        prefix_sums = [0, *accumulate(line.length for line in lines)]
        for region, indices in groupby(range(len(lines)), lambda i: lines[i].region):
            indices = list(indices)
            windows = [
                (i, prefix_sums[min(i + self.window, indices[-1] + 1)] - prefix_sums[i])
                for i in indices
            ]
            for has_text, group in groupby(windows, lambda window: window[1] > 0):
                if has_text:
                    positions, sums = zip(*group, strict=True)
                    start = next(i for i in positions if lines[i].length)
                    stop = positions[-1] + 1
                    yield _CandidateSpan(
                        start,
                        stop,
                        prefix_sums[stop] - prefix_sums[start],
                        max(sums),
                        lines[start].standing,
                        region,
                    )

    def _prose(self, spans: list[_CandidateSpan]) -> list[_CandidateSpan]:
        """Filter spans by density, merge those in the same ``<article>``, then filter by relative size."""
        min_peak = min(self.surge, max(span.peak for span in spans))
        dense_spans = []
        for candidate in (span for span in spans if span.peak >= min_peak):
            if (
                dense_spans
                and candidate.standing == _IN_ARTICLE
                and candidate.region == dense_spans[-1].region
            ):
                dense_spans[-1] = dense_spans[-1]._replace(
                    stop=candidate.stop, size=dense_spans[-1].size + candidate.size
                )
            else:
                dense_spans.append(candidate)
        min_size = self.share * max(span.size for span in dense_spans)
        return [span for span in dense_spans if span.size >= min_size]

    def _choose(self, spans: list[_CandidateSpan]) -> list[_CandidateSpan]:
        """Select the article's spans. Content priority decides only if sizes are comparable or no span is dense."""
        spans_by_priority, sizes = {}, {}
        for priority in {span.standing for span in spans}:
            spans_by_priority[priority] = self._prose(
                [span for span in spans if span.standing == priority]
            )
            # Size each <article> separately, so that many comments cannot add up to outweigh the main story.
            sizes[priority] = (max if priority == _IN_ARTICLE else sum)(
                span.size for span in spans_by_priority[priority]
            )
        candidates = sorted(chain(*spans_by_priority.values()))
        max_size = max(
            (sizes[span.standing] for span in candidates if span.peak >= self.surge),
            default=0,
        )
        min_priority = max(
            (level for level in sizes if sizes[level] >= self.rival_share * max_size),
            default=_OUTSIDE,
        )
        return [
            span
            for span in candidates
            if span.standing >= min_priority
            and sizes[span.standing] >= self.share * max_size
        ]

    def text_of(self, html: Column | str) -> Column:
        """Apply ``main_text`` to a column of HTML pages."""

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(map(self.main_text, pages.to_pylist()), pa.string())

        return make_text_udf(extract_batch, "string")(html)

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add the extracted ``text`` and its length in code points, ``n_chars``, to every row, including duplicates.

        Existing columns with those names are overwritten. No shuffle is needed, and empty input gives an empty result.
        """
        return pages.withColumn("text", self.text_of(html_column)).withColumn(
            "n_chars", F.length("text").cast("long")
        )

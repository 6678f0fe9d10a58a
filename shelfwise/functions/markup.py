"""Executor-side element lookup over an Arrow batch of HTML pages.

Spark's ``xpath`` rejects unclosed tags and regular expressions cannot handle nesting, so this step
runs in Python. It only finds elements and returns raw text; all other processing stays in Spark.
Parsing is vectorized, and Python loops only over distinct tags and irregular markup.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cached_property
from html import unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.functions.arrays import to_list_array

# Void elements from the HTML standard, which have no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NO_ELEMENT = -1

# Everything up to a tag's closing bracket, ignoring brackets inside quoted values.
_ATTRIBUTES = r"""[^>=]*+(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*+)*+"""
# A complete start or end tag, capturing the slash and the tag name.
_TAG = re.compile(
    rf"<(?!(?:script|style)[\s/>])(/?)([a-z][^\s/>]*+){_ATTRIBUTES}>", re.A | re.I
)
# A script or style with its content, a tag, a comment or a declaration. Each may be truncated.
_ANY_MARKUP = re.compile(
    rf"<(?:(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|/?[a-z]{_ATTRIBUTES}>?|!--.*?(?:-->|\Z)|[^>]*>?)".encode(),
    re.I | re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.A
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.A)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Lookup table indexed by byte: whether a preceding "<" starts markup rather than literal text.
_IS_MARKUP_START = np.array(
    [bytes([byte]).isalpha() or byte in b"/!?" for byte in range(256)]
)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric ones that would make ``unescape`` raise."""
    return unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))


def _decode_entity(found: re.Match) -> str:
    """Decode one matched entity. As in a browser, ``&copy=1`` in a link is left unchanged."""
    return (
        _decode_entities(found[0]) if found[1] in html5 or "#" in found[1] else found[0]
    )


def _get_attribute(tag: str, name: str) -> str | None:
    """Return the decoded value of a tag's attribute, or None if it is missing."""
    values = [
        "".join(groups)
        for key, *groups in _ATTRIBUTE.findall(tag)
        if key.lower() == name
    ]
    return _ENTITY.sub(_decode_entity, values[-1]) if values else None


def _map_distinct(texts: pa.Array, func: Callable[[str], str | None]) -> pa.Array:
    """Apply ``func`` to ``texts``, calling it once per distinct value."""
    encoded = texts.dictionary_encode()
    return pa.array(map(func, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def _find_closing_positions(codes: np.ndarray) -> np.ndarray:
    """Return where each token's element ends. A start tag has code n > 0; its end tag has -n."""
    ends = np.arange(len(codes))
    unmatched = np.flatnonzero(codes)
    while True:
        unmatched_codes = codes[unmatched]
        pairs = np.flatnonzero(
            (unmatched_codes[:-1] > 0) & (unmatched_codes[:-1] == -unmatched_codes[1:])
        )
        if 20 * len(pairs) <= len(unmatched):
            break
        ends[unmatched[pairs]] = unmatched[pairs + 1]
        unmatched = np.delete(unmatched, np.r_[pairs, pairs + 1])
    # Tags left after matching adjacent pairs are mostly unclosed or orphaned, and need a stack.
    stack, n_open = [], Counter()
    for position, code in zip(
        unmatched.tolist(), unmatched_codes.tolist(), strict=True
    ):
        if code > 0:
            stack.append((position, code))
            n_open[code] += 1
        elif n_open[-code]:
            closed_code = None
            while closed_code != -code:
                element, closed_code = stack.pop()
                ends[element] = position
                n_open[closed_code] -= 1
    return ends


class TokenizedPages:
    """A batch of tokenized HTML pages. An element is identified by the position of its start tag.

    A selector is ``tag`` or ``tag.class``, or several of these joined by `` > ``. An unclosed
    element ends with its parent or page. The contents of comments, scripts and styles are ignored.
    """

    def __init__(self, html: pa.Array):
        html = html.fill_null("").cast(pa.large_string())
        page_offsets = np.frombuffer(
            html.buffers()[1], np.int64, len(html) + 1, 8 * html.offset
        )
        self._bytes = html.buffers()[2]
        starts, stops, tag_ids = self._tokenise(page_offsets)
        # Wrap each page in two empty sentinel tokens, which act as a root element's tags.
        first_tokens = np.searchsorted(starts, page_offsets)
        insert_at = first_tokens.repeat(2)[1:-1]
        sentinel_offsets = page_offsets.repeat(2)[1:-1]
        self._page_ends = first_tokens[1:] + 2 * np.arange(len(html)) + 1
        self._kinds = np.insert(tag_ids, insert_at, [-2, -1] * len(html))
        self._pieces = self._cut(
            np.insert(starts, insert_at, sentinel_offsets),
            np.insert(stops, insert_at, sentinel_offsets),
        )
        self._codes = np.array([*self._classify(), 1, -1])[self._kinds]
        self._ends = _find_closing_positions(self._codes)

    def _cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return a zero-copy array that interleaves each token with the text following it."""
        offsets = pa.py_buffer(
            np.append(np.column_stack([starts, stops]), stops.max(initial=0))
        )
        return pa.LargeStringArray.from_buffers(2 * len(starts), offsets, self._bytes)

    def _tokenise(
        self, page_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's byte range and its index into the distinct ``_tags``."""
        data = np.frombuffer(self._bytes, np.uint8)[page_offsets[0] : page_offsets[-1]]
        starts = np.flatnonzero(data[:-1] == ord("<"))
        starts = starts[_IS_MARKUP_START[data[starts + 1]]] + page_offsets[0]
        page_stops = page_offsets[np.searchsorted(page_offsets, starts, "right")]
        starts, page_stops = (
            starts[starts + 1 < page_stops],
            page_stops[starts + 1 < page_stops],
        )
        close_brackets = np.append(
            np.flatnonzero(data == ord(">")) + page_offsets[0], page_offsets[-1]
        )
        stops = np.minimum(
            close_brackets[np.searchsorted(close_brackets, starts)] + 1, page_stops
        )
        stops[:-1] = np.minimum(stops[:-1], starts[1:])
        encoded = (
            self._cut(starts, stops)
            .take(2 * np.arange(len(starts)))
            .dictionary_encode()
        )
        self._tags = list(
            map(_TAG.fullmatch, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        tag_ids = encoded.indices.to_numpy().copy()
        is_token = np.ones(len(starts), bool)
        # Comments, scripts and tags with quoted brackets extend further; drop tokens inside them.
        is_irregular = np.array([tag is None for tag in self._tags], bool)
        for token in np.flatnonzero(is_irregular[tag_ids]).tolist():
            if is_token[token]:
                markup = _ANY_MARKUP.match(
                    self._bytes, starts[token], page_stops[token]
                )
                stops[token], tag_ids[token] = markup.end(), len(self._tags)
                self._tags.append(_TAG.fullmatch(markup[0].decode()))
                is_token[token + 1 : starts.searchsorted(markup.end())] = False
        return starts[is_token], stops[is_token], tag_ids[is_token]

    def _classify(self) -> list[int]:
        """Return each distinct tag's nesting code and index the tags by matching selector step."""
        self._kinds_of_step, code_by_name, codes = (
            defaultdict(list),
            {},
            [0] * len(self._tags),
        )
        for tag_id, match in enumerate(self._tags):
            if not match:
                continue
            tag, name = match[0], match[2].lower()
            code = code_by_name.setdefault(name, len(code_by_name) + 2)
            if match[1]:
                codes[tag_id] = -code
                continue
            if not (
                name in VOID_TAGS
                or tag.endswith(('"/>', "'/>", " />", f"<{match[2]}/>"))
            ):
                codes[tag_id] = code
            self._kinds_of_step[name].append(tag_id)
            if "class" in tag.lower():
                for class_name in re.findall(
                    r"(?a)\S+", _get_attribute(tag, "class") or ""
                ):
                    self._kinds_of_step[f"{name}.{class_name}"].append(tag_id)
        return codes

    @cached_property
    def _depths(self) -> np.ndarray:
        """The nesting depth immediately after each token."""
        is_start = self._codes > 0
        return np.cumsum(
            is_start - np.bincount(self._ends[is_start], minlength=len(is_start))
        )

    def _children(self, elements: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose parent is one of ``elements``."""
        if not len(elements := elements[self._codes[elements] > 0]):
            return elements
        # Ordered by depth and then position, a parent is the last element before its child.
        n_tokens = len(self._codes)
        keys = np.sort(self._depths[elements] * n_tokens + elements)
        parent_depth = self._depths[candidates - 1]
        depth, parent = np.divmod(
            keys[keys.searchsorted(parent_depth * n_tokens + candidates) - 1], n_tokens
        )
        is_inside = (parent < candidates) & (candidates < self._ends[parent])
        return candidates[is_inside & (depth == parent_depth)]

    def select(self, selector: str) -> np.ndarray:
        """Return all elements that match ``selector``, in document order."""
        parent_selector, _, step = selector.rpartition(" > ")
        tag_mask = np.zeros(len(self._tags) + 2, bool)
        tag_mask[self._kinds_of_step[step]] = True
        matches = np.flatnonzero(tag_mask[self._kinds])
        return (
            self._children(self.select(parent_selector), matches)
            if parent_selector
            else matches
        )

    def _innermost(
        self, elements: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the innermost of the sorted ``elements`` that is open after each token.

        Return (indices into ``elements``, tokens), omitting tokens outside all of the elements.
        """
        ends = np.sort(self._ends[elements])
        n_tokens = len(self._codes)

        def count_open(positions: np.ndarray) -> np.ndarray:
            return elements.searchsorted(positions, "right") - ends.searchsorted(
                positions, "right"
            )

        tokens = tokens[count_open(tokens) > 0]
        non_void = elements[self._codes[elements] > 0]
        keys = np.sort(count_open(non_void) * n_tokens + non_void)
        ancestors = (
            keys[keys.searchsorted(count_open(tokens) * n_tokens + tokens, "right") - 1]
            % n_tokens
        )
        return elements.searchsorted(ancestors), tokens

    def within(
        self, elements: np.ndarray, selector: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (nearest ancestor's index in ``elements``, descendant) arrays for all matches."""
        ancestor_ids, prev_tokens = self._innermost(elements, self.select(selector) - 1)
        return ancestor_ids, prev_tokens + 1

    def first(self, elements: np.ndarray, selector: str) -> np.ndarray:
        """Return the first matching descendant of each element, or ``NO_ELEMENT``."""
        matches = np.append(self.select(selector), len(self._codes))
        next_match = matches[np.searchsorted(matches, elements, "right")]
        return np.where(next_match < self._ends[elements], next_match, NO_ELEMENT)

    def text(self, elements: np.ndarray) -> pa.Array:
        """Return each element's text content, with entities decoded and whitespace preserved."""
        is_missing = elements == NO_ELEMENT
        spans = np.where(is_missing, 0, [elements, self._ends[elements]])
        # Decode each text run only once, even if several of the elements contain it.
        n_starts, n_stops = (
            np.bincount(bounds, minlength=len(self._codes)) for bounds in spans
        )
        tokens = np.flatnonzero(np.cumsum(n_starts - n_stops))
        runs = self._pieces.take(2 * tokens + 1).cast(pa.string())
        has_entity = pc.match_substring(runs, "&")
        runs = pc.replace_with_mask(
            runs, has_entity, _map_distinct(runs.filter(has_entity), _decode_entities)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), "")[0]
        content = joined.as_buffer().to_pybytes()
        offsets = np.r_[0, pc.binary_length(runs).to_numpy().cumsum()][
            tokens.searchsorted(spans)
        ]
        texts = [
            content[start:stop] for start, stop in zip(*offsets.tolist(), strict=True)
        ]
        return pa.array(texts, pa.binary(), mask=is_missing).view(pa.string())

    def first_text(self, elements: np.ndarray, selector: str) -> pa.Array:
        """Return the text of each element's first matching descendant, or null if there is none."""
        return self.text(self.first(elements, selector))

    def first_link(self, elements: np.ndarray) -> pa.Array:
        """Return the ``href`` of the first link inside each element, or null if there is none."""
        links = self.first(elements, "a")
        tag_ids, inverse = np.unique(self._kinds[links], return_inverse=True)
        hrefs = [
            _get_attribute(self._tags[i][0], "href") if i >= 0 else None
            for i in tag_ids.tolist()
        ]
        return pa.array(hrefs, pa.string()).take(inverse)

    def child_counts(self, elements: np.ndarray) -> np.ndarray:
        """Count each element's direct children, including elements, comments and text runs."""
        parent_ids, tokens = self._innermost(elements, np.arange(len(self._codes)))
        order = parent_ids.argsort(kind="stable")
        parent_ids = parent_ids[order]
        tokens = tokens[order]
        is_top_level = self._depths[tokens] == self._depths[elements][parent_ids]
        before_node = is_top_level & (self._codes[tokens + 1] >= 0)
        before_text = is_top_level & (
            pc.binary_length(self._pieces).to_numpy()[2 * tokens + 1] > 0
        )
        # Text fragments separated only by an unmatched end tag share a run id and count once.
        run_ids = (parent_ids + np.cumsum(before_node) - before_node)[before_text]
        run_parent_ids = parent_ids[before_text][
            np.unique(run_ids, return_index=True)[1]
        ]
        return np.bincount(
            np.r_[parent_ids[before_node], run_parent_ids], minlength=len(elements)
        )

    def per_page(self, elements: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group ``values``, which are aligned with ``elements``, into one list per page."""
        return to_list_array(
            np.searchsorted(self._page_ends, elements), len(self._page_ends), values
        )

    def count(self, selector: str) -> np.ndarray:
        """Count the elements that match ``selector`` on each page."""
        return np.diff(
            np.searchsorted(self.select(selector), self._page_ends), prepend=0
        )

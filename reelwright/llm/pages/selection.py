"""Align the lines of two pages and select the article from the lines they do not share."""

from collections import Counter, defaultdict, deque
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

from reelwright.llm.pages.lines import Container, Line

# Alignments whose LCS table exceeds this many cells are split in two to bound memory use.
_MAX_CELLS = 1 << 26


def longest_common_subsequence(
    first: Sequence[int], second: Sequence[int]
) -> list[int]:
    """Return the indices in ``first`` of a longest common subsequence (LCS) with ``second``."""
    shared = set(first).intersection(second)
    indices = [i for i, key in enumerate(first) if key in shared]
    aligned = _align(
        [first[i] for i in indices], [key for key in second if key in shared]
    )
    return [indices[i] for i in aligned]


def _align(first: list[int], second: list[int]) -> list[int]:
    """Backtrack through the LCS table, splitting it first if it is too large (Hirschberg 1975)."""
    if len(first) > 1 and len(first) * len(second) > _MAX_CELLS:
        mid = len(first) // 2
        upper = _final_lcs_lengths(first[:mid], second)
        lower = _final_lcs_lengths(first[mid:][::-1], second[::-1])[::-1]
        split = max(
            range(len(second) + 1), key=lambda column: upper[column] + lower[column]
        )
        suffix_indices = _align(first[mid:], second[split:])
        return _align(first[:mid], second[:split]) + [mid + i for i in suffix_indices]
    rows, column, indices = list(_iter_lcs_rows(first, second)), len(second), []
    for i in reversed(range(len(first))):
        prefix_mask = (1 << column) - 1
        if (rows[i + 1] & prefix_mask).bit_count() > (
            rows[i] & prefix_mask
        ).bit_count():
            indices.append(i)
            column = (rows[i + 1] & prefix_mask).bit_length() - 1
    return indices[::-1]


def _iter_lcs_rows(first: list[int], second: list[int]) -> Iterator[int]:
    """Yield each row of the LCS table as a bitmask of the columns where the length increases.

    Each row is derived from the previous one in a few bit-parallel operations (Allison and Dix 1986).
    """
    columns_by_key = defaultdict(list)
    for column, key in enumerate(second):
        columns_by_key[key].append(column)

    @lru_cache(maxsize=1024)
    def get_match_mask(key: int) -> int:
        return sum(1 << column for column in columns_by_key[key])

    yield (row := 0)
    for key in first:
        combined = row | get_match_mask(key)
        yield (row := combined & ((combined - (row << 1 | 1)) ^ combined))


def _final_lcs_lengths(first: list[int], second: list[int]) -> list[int]:
    (row,) = deque(_iter_lcs_rows(first, second), maxlen=1)
    return list(
        accumulate((row >> column & 1 for column in range(len(second))), initial=0)
    )


def select_article_lines(lines: list[Line], shared: Collection[int]) -> list[Line]:
    """Return the article's lines, given the indices of the lines shared with neighboring pages.

    The article is the region with the most unshared text: an ``article`` or ``main`` element if
    there is one, otherwise the block around the headline. Shared lines are dropped as boilerplate,
    unless they appear among the article's paragraphs, where they are treated as quotations, or the
    neighbors appear to be duplicates of the page.
    """
    own = {i: line for i, line in enumerate(lines) if i not in shared}
    if _is_duplicate_page(lines, own.values()):
        own = dict(enumerate(lines))
    article = _find_largest_container(own.values(), "article")
    scope = article or _find_largest_container(own.values(), "main")
    own = {i: line for i, line in own.items() if not scope or scope in line.place}
    body = _find_largest_container(own.values(), "container")
    if not article:
        own = _filter_to_headline_block(own, body)
    body_indices = [i for i, line in own.items() if line.place.container is body]
    return [
        line
        for i, line in enumerate(lines)
        if i in own
        or (
            line.place.container is body
            and (article or body_indices[0] < i < body_indices[-1])
        )
    ]


def _is_duplicate_page(lines: list[Line], own: Collection[Line]) -> bool:
    """Return whether the unshared text is empty, or no longer than a fully shared ``article``."""
    article_chars = sum(len(line.text) for line in lines if line.place.article)
    unshared_chars = sum(len(line.text) for line in own)
    return unshared_chars <= article_chars and not any(
        line.place.article for line in own
    )


def _find_largest_container(lines: Collection[Line], kind: str) -> Container | None:
    """Return the article, main element or container with the most non-link text (first on a tie)."""
    char_counts = Counter()
    for line in lines:
        if container := getattr(line.place, kind):
            char_counts[container] += len(line.text) - line.link_chars
    return max(char_counts, key=char_counts.get, default=None)


def _filter_to_headline_block(own: dict[int, Line], body: Container) -> dict[int, Line]:
    """Keep lines under the lowest common ancestor of body and headline, or with the body's path.

    Link lists outside the body are dropped.
    """
    ancestor_depths, container = {}, body
    while container:
        ancestor_depths[container], container = container.depth, container.parent

    def get_common_depth(line: Line) -> int:
        chain = [line.place.container]
        while chain[-1] not in ancestor_depths:
            chain.append(chain[-1].parent)
        ancestor_depths.update(dict.fromkeys(chain, ancestor_depths[chain[-1]]))
        return ancestor_depths[chain[0]]

    min_depth = max(
        (get_common_depth(line) for line in own.values() if line.place.headline),
        default=0,
    )

    def is_article_line(line: Line) -> bool:
        container = line.place.container
        is_link_list = 2 * line.link_chars > len(line.text) and not line.place.headline
        is_near = container.path == body.path or get_common_depth(line) >= min_depth
        return container is body or (is_near and not is_link_list)

    return {i: line for i, line in own.items() if is_article_line(line)}

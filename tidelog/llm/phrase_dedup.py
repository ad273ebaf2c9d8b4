"""Removal of repeated word sequences, found in prefix-partitioned suffix trees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog.llm.repeats import Scheme, without_repeats
from tidelog.llm.suffix_dedup import for_each_document

_NO_ID = 2**63


class SuffixTree:
    """Suffixes of word sequences that share a prefix, cut at a fixed depth.

    An edge holds the words up to the next branching, so a node lies only where
    suffixes part; a suffix that reaches the full depth ends in a leaf with the
    smallest id that has it. Repeats of full length are the leaves reached more
    than once.
    """

    def __init__(self) -> None:
        self.root: dict = {}

    def add(self, words: tuple[bytes, ...], at: int) -> list:
        """Insert one suffix; returns its leaf, whose last item is the smallest id."""
        node, i = self.root, 0
        while True:
            edge = node.get(words[i])
            if edge is None:
                node[words[i]] = edge = [words[i:], None, at]
                return edge
            label = edge[0]
            rest = words[i:i + len(label)]
            if rest != label:
                n = next(k for k, (a, b) in enumerate(zip(rest, label, strict=True)) if a != b)
                edge[0] = label[n:]
                node[words[i]] = edge = [label[:n], {label[n]: edge}, _NO_ID]
                label = label[:n]
            i += len(label)
            if edge[1] is None:
                edge[2] = min(edge[2], at)
                return edge
            node = edge[1]


def _encode(ranked: list[bytes]) -> tuple[list[bytes]]:
    return (ranked,)


def _judge(runs: list, scheme: Scheme) -> list[list[int]]:
    """Masks for the regions of each run: one tree for each prefix.

    Regions of one prefix stand together in every run; each of their windows is
    a suffix of the region cut at the window's length.
    """
    groups: dict[bytes, list[tuple[int, int]]] = {}
    for run, ((regions,), _) in enumerate(runs):
        for i, region in enumerate(regions):
            groups.setdefault(b" ".join(region.split(b"\n", 1)[0].split(b" ", scheme.anchor)[:scheme.anchor]), []).append((run, i))
    masks = [[0] * len(least) for _, least in runs]
    full = 2**scheme.most - 1
    for members in groups.values():
        least: dict[bytes, int] = {}
        for run, i in members:
            region, at = runs[run][0][0][i], runs[run][1][i]
            least[region] = min(at, least.get(region, _NO_ID))
        found = dict.fromkeys(least, 0)
        if len(least) > 1:
            tree, leaves = SuffixTree(), {}
            for region, at in least.items():
                right, left = region.split(b"\n", 1)
                words = tuple(left.split() + right.split())
                leaves[region] = [tree.add(words[j:j + scheme.window], at) for j in range(len(words) - scheme.window + 1)]
            found = {r: sum(1 << j for j, leaf in enumerate(leaves[r]) if leaf[2] < at) for r, at in least.items()}
        for run, i in members:
            region = runs[run][0][0][i]
            masks[run][i] = full if runs[run][1][i] > least[region] else found[region]
    return masks


def remove_repeated_phrases(docs: DataFrame, length: int = 13, prefix: int = 5, with_text: bool = False) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start
    in a document with a smaller doc_id.

    Columns: doc_id, n_words, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the kept words joined by one space). With ``with_text``, all
    columns of ``docs`` come back instead, ``text`` being those words, and these
    counts beside them, in place of columns so named.

    Words are runs of anything but ASCII white space, unchanged; windows never
    cross documents and are judged on the input. A null text has no words. A
    null doc_id comes after every other; rows with equal ids are not earlier
    than each other. An empty table gives no rows.

    Suffixes are partitioned by prefixes of ``prefix`` words, chosen within
    each window, and those of a very common prefix by all their words; see
    ``repeats`` for which of them need to travel.
    """
    scheme = Scheme(words=True, window=length, anchor=min(prefix, length))
    left = without_repeats(docs, scheme, _encode, _judge, with_text)
    return for_each_document(docs, left, length, "n_words", with_text)

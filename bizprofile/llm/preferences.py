"""Training rows for preference optimisation from chosen and rejected conversations.

The turns that both conversations of a pair begin with are rendered once, as the
prompt. What follows becomes two completions over the same prompt, each with a
mask that is 1 on the tokens to learn: those of assistant turns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

Turn = tuple[str, str]
COLUMNS = ("pair_id long, prompt string, prompt_turns int, prompt_ids array<int>, chosen_ids array<int>, "
           "chosen_mask array<int>, rejected_ids array<int>, rejected_mask array<int>")


def common_turns(chosen: list[Turn], rejected: list[Turn]) -> int:
    """How many turns both conversations begin with."""
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    return n


def render(turn: Turn) -> tuple[str, str]:
    """The header and the body of a turn as text."""
    role, text = turn
    return f"<|im_start|>{role}\n", f"{text}<|im_end|>\n"


def _format(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True

        def completion(turns: list[Turn]) -> tuple[list[int], list[int]]:
            ids: list[int] = []
            mask: list[int] = []
            for turn in turns:
                for part, learned in zip(render(turn), (0, int(turn[0] == "assistant"))):
                    new = tokenizer.encode(part, add_special_tokens=False).ids
                    ids += new
                    mask += [learned] * len(new)
            return ids, mask

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                chosen, rejected = ([(t["role"] or "user", t["text"] or "") for t in row[side] or [] if t]
                                    for side in ("chosen", "rejected"))
                shared = common_turns(chosen, rejected)
                prompt = "".join(a + b for a, b in map(render, chosen[:shared]))
                rows.append((row["pair_id"], prompt, shared, completion(chosen[:shared])[0],
                             *completion(chosen[shared:]), *completion(rejected[shared:])))
            kinds = [pa.int64(), pa.string(), pa.int32()] + [pa.list_(pa.int32())] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                names=[c.split()[0] for c in COLUMNS.split(", ")])
    return run


def format_preferences(pairs: DataFrame, definition: str) -> DataFrame:
    """One training row per pair (pair_id, chosen, rejected).

    Both sides are arrays of turns with role and text; ``definition`` is the JSON
    of a tokenizer. A null role counts as user, a null text as empty, a null turn
    or side as absent. Where one conversation begins with the whole other one,
    the shorter one's completion is empty; for equal ones both are. Tokens are
    made turn by turn, so the prompt's ids are the same for both sides.
    """
    return pairs.select("pair_id", "chosen", "rejected").mapInArrow(_format(definition), COLUMNS)

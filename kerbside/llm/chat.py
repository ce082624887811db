"""Format conversations for training using a declarative chat template.

A template is a finite-state machine whose states are the roles. Each state defines which roles may follow,
whether the conversation may end there and whether the turn contributes to the loss; the template supplies
the delimiters. The machine moves to the speaker's state even after an invalid transition, so one error does
not hide the next, and every turn is formatted whether or not it passes validation.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, starmap
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.texts import split_batches, sanitize_text
from kerbside.operators.ordering import SkewAwareWindow

_ROLE_FIELD = "{role}"
_DIGESTS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_faults": pa.int64(),
    }
)


@dataclass(frozen=True)
class RoleState:
    """A role's allowed next roles, whether it may end a conversation, and whether its text contributes to the loss."""

    then: Sequence[str]
    may_end: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening`` (with ``{role}`` substituted), its text, then ``closing``.

    Any of ``control_strings`` found in the text is escaped by inserting a backslash after its first character.
    An occurrence that already has backslashes there gets one more, so escaping is fully reversible.

    Attributes:
        first: The roles that may start a conversation.
        closing_loss: Whether the closing of a trained turn also contributes to the loss, to teach the model to stop.
    """

    first: Sequence[str]
    states: Mapping[str, RoleState]
    opening: str
    closing: str
    control_strings: Sequence[str]
    closing_loss: bool = False

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.first,
            *(role for state in self.states.values() for role in state.then),
        }
        if not referenced_roles <= self.states.keys():
            raise ValueError(
                f"Roles without a state: {sorted(referenced_roles - self.states.keys())}"
            )
        role_prefix, _, role_suffix = self.opening.partition(_ROLE_FIELD)
        if not re.match(r"[^\w%+*.-]", role_suffix):
            raise ValueError(
                "The opening must hold {role}, followed by a separator such as a line break"
            )
        if not all(
            marker.startswith(tuple(self.control_strings))
            for marker in (role_prefix, self.closing)
        ):
            raise ValueError(
                "The opening and the closing must start with a control string"
            )
        first_chars = {control[:1] for control in self.control_strings}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.control_strings
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no first character inside one"
            )

    def escape(self, text: Column) -> Column:
        """Escape the control strings in a text column."""
        return F.regexp_replace(text, self._inside_control(""), r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(self._inside_control(r"\\"), lambda match: match[0][0], text)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        role_prefix, _, role_suffix = self.opening.partition(_ROLE_FIELD)
        turns = (
            turn.removesuffix(self.closing).partition(role_suffix)
            for turn in formatted_text.split(role_prefix)[1:]
        )
        return [(unquote_plus(role), self.unescape(text)) for role, _, text in turns]

    def _inside_control(self, escape_pattern: str) -> str:
        """Build a regex matching the first character of a control string, escaped or not, plus ``escape_pattern``.

        The regex is valid in both Java and Python.
        """
        parts = (
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self.control_strings
        )
        return "|".join(rf"{head}{escape_pattern}(?=\\*{tail})" for head, tail in parts)


CHATML = ChatTemplate(
    first=("system", "user"),
    states={
        "system": RoleState(then=("user",)),
        "user": RoleState(then=("assistant",)),
        "assistant": RoleState(then=("user", "tool"), may_end=True, loss=True),
        "tool": RoleState(then=("assistant", "tool")),
    },
    opening="<|im_start|>{role}\n",
    closing="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate and format each row of ``turns`` (conv_id, turn, role, text).

    Rows are ordered by turn (nulls last), then role (nulls last), then text. Duplicate rows are kept.
    A null text or role is treated as empty, and rows with a null conv_id form one conversation. Roles are
    percent-encoded, which leaves plain names unchanged. Very long conversations are split across tasks.
    Other columns are ignored.

    Returns:
        conv_id; zero-based ``position``; role; ``segments``, an array of (``text``, ``loss``) structs; and
        ``fault``: the first applicable of ``unknown_role``, ``out_of_order`` and ``unfinished``, or null.
    """
    df = turns.select("conv_id", "turn", "role", sanitize_text())
    order_by = [F.col("turn").isNull(), "turn", F.col("role").isNull(), "role", "text"]
    ordering = SkewAwareWindow.fit(df, ["conv_id"], order_by)
    role = F.coalesce("role", F.lit(""))
    df = ordering.running_sum(
        ordering.neighbours(df, role, before="state", after="next"), F.lit(1), "number"
    )

    is_valid_transition = F.when(F.col("state").isNull(), role.isin(*template.first))
    for name, state in template.states.items():
        is_valid_transition = is_valid_transition.when(
            F.col("state") == name, role.isin(*state.then)
        )
    may_end = role.isin(
        *(name for name, state in template.states.items() if state.may_end)
    )
    validation_error = (
        F.when(~role.isin(*template.states), "unknown_role")
        .when(~is_valid_transition, "out_of_order")
        .when(F.col("next").isNull() & ~may_end, "unfinished")
    )

    loss_mask = role.isin(
        *(name for name, state in template.states.items() if state.loss)
    )
    role_prefix, _, role_suffix = template.opening.partition(_ROLE_FIELD)
    segments = (
        (
            F.concat(F.lit(role_prefix), F.url_encode(role), F.lit(role_suffix)),
            F.lit(False),
        ),
        (template.escape(F.col("text")), loss_mask),
        (F.lit(template.closing), loss_mask & template.closing_loss),
    )
    return df.select(
        "conv_id",
        (F.col("number") - 1).alias("position"),
        "role",
        F.array(
            *(
                F.struct(text.alias("text"), flag.alias("loss"))
                for text, flag in segments
            )
        ).alias("segments"),
        validation_error.alias("fault"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1_000
) -> DataFrame:
    """Aggregate :func:`format_turns` into conv_id, ``part``, ``text``, ``segments`` and ``faults`` (position, fault).

    A conversation with more than ``turns_per_part`` turns is split across multiple rows to limit row size.
    """
    parts = format_turns(turns, template).groupBy(
        "conv_id", F.floor(F.col("position") / turns_per_part).alias("part")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    validation_errors = F.sort_array(
        F.collect_list(
            F.when(F.col("fault").isNotNull(), F.struct("position", "fault"))
        )
    )
    parts = parts.agg(
        F.flatten(sorted_turns["segments"]).alias("segments"),
        validation_errors.alias("faults"),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "faults",
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit :func:`format_conversations` by parsing its output into one row of hashes and counts per conversation.

    SHA-256 is sequential, so all parts of a conversation are streamed through one task, a batch at a time.

    Returns:
        conv_id; ``n_turns``; ``turns_sha256``, over role, newline, text, newline for each turn; ``loss_chars``
        and ``loss_sha256`` of the unescaped text that contributes to the loss; ``formatted_chars``; ``n_faults``.
    """

    def compute_digest(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts: Counter = Counter()
        for row in rows:
            parsed_turns = template.parse(row["text"])
            loss_text = "".join(map(template.unescape, row["masked"]))
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(parsed_turns),
                loss_chars=len(loss_text),
                formatted_chars=len(row["text"]),
            )
            counts.update(n_faults=row["n_faults"])
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        digests = starmap(compute_digest, groupby(rows, itemgetter("conv_id")))
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)

    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"].alias(
        "masked"
    )
    df = parts.select(
        "conv_id", "part", "text", loss_texts, F.size("faults").alias("n_faults")
    )
    sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        compute_partition_digests, from_arrow_schema(_DIGEST_SCHEMA)
    )

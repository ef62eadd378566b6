"""Apply a chat template to conversations to produce training text, with round-trip validation.

Each turn is rendered, parsed and compared with its source. A mismatch means its content conflicts with the template,
so it is rendered again at a higher escape level until it round-trips. The assembled text is validated again, and
the job fails on a mismatch. This prevents message content from injecting a turn or shifting the loss mask.

Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are kept as separate turns. A null role
or text is treated as empty, rows with a null `conv_id` form one conversation, and empty input gives an empty result.
Other columns are ignored.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, make_valid_utf8

from starforge.llm.corpus import valid_utf8_text
from starforge.llm.expressions import code_points, cut, let, quoted, running

TURNS_PER_PART = 1000

_TURN = f"coalesce(bigint(turn), {2**63 - 1})"


@dataclass(frozen=True)
class ChatTemplate:
    r"""The grammar of a rendered conversation:

        conversation = turn*
        turn         = OPEN(role) content CLOSE(role) | NAME content SAYS content END

    `marks` lists each standard role with its opening and closing delimiters, and `named` holds the three delimiters
    for any other role. These control strings are escaped in content by inserting a backslash after the first
    character, as in `<\/s>`. The parser removes one such backslash.
    """

    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        controls = self.controls
        has_nested = sum(
            inner in outer for inner in controls for outer in controls
        ) > len(controls)
        has_overlap = any(
            b.startswith(a[offset:])
            for a in controls
            for b in controls
            for offset in range(1, len(a))
        )
        if (
            has_nested
            or has_overlap
            or any(len(control) < 2 or "\\" in control for control in controls)
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash, and must not overlap"
            )

    @property
    def controls(self) -> list[str]:
        return [*(control for _, *pair in self.marks for control in pair), *self.named]

    def render(self, role: str, text: str, escape_level: int) -> str:
        """Return SQL for a struct with the `opening`, `content` and `closing` of a turn.

        Level 0 escapes nothing, 1 escapes control strings, and 2 also escapes those that already look escaped.
        """

        def escape(value: str) -> str:
            if not escape_level:
                return value
            pattern = self._defusable("" if escape_level == 1 else r"\\*+")
            return f"regexp_replace({value}, {quoted(pattern)}, {quoted('$0' + 2 * chr(92))})"

        role_tag, content_tag, end_tag = map(quoted, self.named)
        openings = " ".join(
            f"WHEN {quoted(role_name)} THEN {quoted(opening)}"
            for role_name, opening, _ in self.marks
        )
        closings = " ".join(
            f"WHEN {quoted(role_name)} THEN {quoted(closing)}"
            for role_name, _, closing in self.marks
        )
        return f"""named_struct(
            'opening', CASE {role} {openings} ELSE concat({role_tag}, {escape(role)}, {content_tag}) END,
            'content', {escape(text)},
            'closing', CASE {role} {closings} ELSE {end_tag} END)"""

    def parse(self, formatted: str) -> str:
        """Return SQL that parses text into (`role`, `text`) turns, or null if it does not follow the grammar.

        A single pass splits the text before every control string, so each token is a control string and the content
        after it. Each token must be followed by the one that the grammar expects.
        """
        control_pattern = "|".join(map(re.escape, self.controls))
        role_tag, content_tag, end_tag = self.named
        next_tags = {
            **{opening: closing for _, opening, closing in self.marks},
            role_tag: content_tag,
            content_tag: end_tag,
        }
        start_tags = ", ".join(quoted(tag) for tag in next_tags if tag != content_tag)
        expected_tag = (
            f"try_element_at({_sql_map(next_tags)}, get(tokens, place - 1).mark)"
        )
        tokens = f"""transform(
            array_remove(split({formatted}, {quoted(f"(?={control_pattern})")}), ''),
            token -> {let({"mark": f"regexp_extract(token, {quoted(f'^(?:{control_pattern})')}, 0)"},
                          "named_struct('mark', mark, 'content', substring(token, length(mark) + 1))")})"""
        is_well_formed = f"""forall(sequence(0, size(tokens)), place -> CASE
            WHEN {expected_tag} IS NOT NULL THEN {expected_tag} <=> get(tokens, place).mark
            ELSE coalesce(get(tokens, place - 1).content = '', true)
                AND coalesce(get(tokens, place).mark IN ({start_tags}), true) END)"""
        role_by_tag = _sql_map({opening: role for role, opening, _ in self.marks})
        role = f"IF(token.mark = {quoted(content_tag)}, {self.unescape('tokens[place - 1].content')}, {role_by_tag}[token.mark])"
        turn = f"named_struct('role', {role}, 'text', {self.unescape('token.content')})"
        turns = f"filter(transform(tokens, (token, place) -> {turn}), parsed -> parsed.role IS NOT NULL)"
        return let({"tokens": tokens}, f"IF({is_well_formed}, {turns}, NULL)")

    def unescape(self, content: str) -> str:
        pattern = "(" + self._defusable(r"\\++") + r")\\"
        return f"regexp_replace({content}, {quoted(pattern)}, '$1')"

    def _defusable(self, backslashes: str) -> str:
        """Return a regex for a control string's first character, when followed by `backslashes` and its suffix."""
        suffixes_by_char: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes_by_char.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        return "|".join(
            f"{char}(?={backslashes}(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into a `formatted` text column.

    `loss_spans` holds the [`start`, `stop`) code point ranges of the content of `loss_role` turns, and `n_escaped`
    counts the turns that needed escaping. To limit task memory on long conversations, each range of `turns_per_part`
    turn numbers becomes a separate row. Concatenate the rows in `part` order to get the full conversation.
    """
    source_df = turns.select(
        "conv_id",
        turn_part_index(turns_per_part).alias("part"),
        expr(_TURN).alias("turn"),
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        valid_utf8_text().alias("text"),
    )
    reparsed = template.parse(
        "concat(attempt.opening, attempt.content, attempt.closing)"
    )
    attempts = ", ".join(
        let(
            {"attempt": template.render("role", "text", escape_level)},
            f"IF({reparsed} = array(struct(role, text)), attempt, NULL)",
        )
        for escape_level in range(3)
    )
    rendered_df = source_df.withColumn(
        "said", expr(f"coalesce({attempts}, raise_error('a turn cannot be escaped'))")
    )

    # The final round-trip check uses a digest instead of the source text, which halves the shuffle size.
    entry = "struct(turn, role, said.content, said.opening, said.closing, md5(text) AS digest)"
    parts_df = rendered_df.groupBy("conv_id", "part").agg(
        expr(f"collect_list({entry}) AS entries"),
        count_if(expr("said.content != text")).alias("n_escaped"),
    )
    sortable_entries = f"transform(entries, e -> struct(e.turn, e.role, {template.unescape('e.content')} AS text, e AS entry))"
    assembled_df = parts_df.withColumn(
        "entries", expr(f"sort_array({sortable_entries}).entry")
    ).selectExpr(
        "*",
        "array_join(transform(entries, e -> concat(e.opening, e.content, e.closing)), '') AS assembled",
        f"{running('transform(entries, e -> length(e.opening) + length(e.content) + length(e.closing))')} AS ends",
    )
    actual = f"transform({template.parse('assembled')}, t -> struct(t.role AS role, md5(t.text) AS digest))"
    expected = "transform(entries, e -> struct(e.role AS role, e.digest AS digest))"
    stop = "reached - length(e.closing)"
    span = f"IF(e.role = {quoted(loss_role)}, named_struct('start', {stop} - length(e.content), 'stop', {stop}), NULL)"
    return assembled_df.selectExpr(
        "conv_id",
        "part",
        f"IF({actual} = {expected}, assembled, raise_error('a conversation does not parse back')) AS formatted",
        f"array_compact(zip_with(entries, ends, (e, reached) -> {span})) AS loss_spans",
        "n_escaped",
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    return expr(f"{_TURN} DIV {turns_per_part}")


def parse_conversations(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `formatted` into a `turns` column (null if malformed) and add the unescaped `loss_text`."""
    span_text = template.unescape(cut("points", "span.start", "span.stop"))
    loss_text = f"array_join(transform(loss_spans, span -> {span_text}), '')"
    return rendered_df.withColumns(
        {
            "turns": expr(template.parse("formatted")),
            "loss_text": expr(let({"points": code_points("formatted")}, loss_text)),
        }
    )


def _sql_map(entries: dict[str, str]) -> str:
    return (
        f"map({', '.join(quoted(text) for entry in entries.items() for text in entry)})"
    )

"""Render the dashboard as a self-contained HTML page from chart data already limited to panel size."""

import math
from collections.abc import Iterable, Sequence
from html import escape
from importlib import resources

from pyspark.sql import Row

from hitscope.dashboard.feeds import PREVIEW_DECIMALS
from hitscope.dashboard.panels import Panel

# A label, followed by one value for each series.
BarRow = Sequence

# Width in pixels of the predicted vs. actual popularity plot.
PLOT_WIDTH = 300


def render_page(title: str, sections: Iterable[str]) -> str:
    """Combine rendered sections into an HTML document."""
    style = resources.files(__package__).joinpath("page.css").read_text("utf-8")
    head = f'<meta charset="utf-8"><title>{escape(title)}</title><style>{style}</style>'
    return "\n".join(
        [
            '<!doctype html><html lang="en">',
            head,
            f"<h1>{escape(title)}</h1>",
            *sections,
            "</html>",
        ]
    )


def render_notice_section(title: str, notice: str) -> str:
    """Render a section with only a notice explaining why it is empty."""
    return _render_section(title, _render_note(notice))


def render_query_section(
    panel: Panel, chart_type: str, data: Sequence[Row], notice: str = ""
) -> str:
    """Render a query's chart (or ``notice``, if given) above a preview table, or its error if the query failed."""
    result = panel.result
    if result is None:
        return render_notice_section(panel.title, f"Failed. {panel.error}")
    if not result.head:
        return render_notice_section(panel.title, "No rows.")
    cells = (
        [f"<td>{_escape_text(row[name])}</td>" for name in result.columns]
        for row in result.head
    )
    preview = _table(result.columns, cells)
    summary = (
        f"<summary>First {len(result.head)} of {result.row_count:,} rows</summary>"
    )
    figure = (
        _render_note(notice)
        if notice
        else _render_chart(chart_type, data, result.numbers)
    )
    return _render_section(
        panel.title, f"{figure}<details open>{summary}{preview}</details>"
    )


def render_model_section(
    title: str,
    metrics: Sequence[Row],
    spread: Sequence[Row],
    importances: Sequence[Row],
) -> str:
    """Render the evaluation metrics, predicted vs. actual plots and the tree model's feature importances."""
    metric_bars = _render_bars(
        ["RMSE", "MAE", "R²"],
        [(row.model, row.rmse, row.mae, row.r2) for row in metrics],
    )
    plots = "".join(
        _render_prediction_spread(
            row.model, [point for point in spread if point.model == row.model]
        )
        for row in metrics
    )
    feature_bars = _render_bars(
        ["importance"], [(row.feature, row.importance) for row in importances]
    )
    return _render_section(
        title,
        f"<h3>Error on test rows</h3>{metric_bars}<h3>Predicted against actual</h3>{plots}<h3>Features</h3>{feature_bars}",
    )


def _render_chart(
    chart_type: str, data: Sequence[Row], numeric_cols: Sequence[str]
) -> str:
    match chart_type:
        case "heatmap":
            return _render_heatmap(data, numeric_cols[-1])
        case "grouped_bars":
            values = {(row.place, row.series): row.value for row in data}
            labels = {row.place: row.label for row in _sort_by_position(data)}
            return _render_bars(
                numeric_cols,
                [
                    (labels[rank], *(values[rank, name] for name in numeric_cols))
                    for rank in labels
                ],
            )
        case "ranked_bars":
            return _render_bars(
                numeric_cols[-1:],
                [(row.label, row.value) for row in _sort_by_position(data)],
            )
        case "column_means":
            return _render_bars(
                ["mean"],
                [(row.column_name, row.mean_value) for row in _sort_by_position(data)],
            )
    return ""


def _sort_by_position(data: Sequence[Row]) -> list[Row]:
    return sorted(data, key=lambda row: row.place)


def _render_bars(series: Sequence[str], rows: Sequence[BarRow]) -> str:
    """Render bars from a zero baseline. Each series has its own column and scale, as charts mix counts and scores."""
    scales = [_extent([0, *values]) for values in list(zip(*rows))[1:]]

    def render_bar(value: float | None, low: float, span: float) -> str:
        length = value if _is_plottable(value) else 0
        style = f"margin-left:{(min(length, 0) - low) / span:.1%};width:{abs(length) / span:.1%}"
        bar_html = (
            f'<span class="{"negative" if length < 0 else ""}" style="{style}"></span>'
        )
        return f'<td class="bar"><span class="track">{bar_html}</span>{_escape_text(value)}</td>'

    return _table(
        ["", *series],
        (
            [
                f"<th>{_escape_text(row[0])}</th>",
                *(render_bar(value, *scale) for value, scale in zip(row[1:], scales)),
            ]
            for row in rows
        ),
    )


def _render_heatmap(cells: Sequence[Row], measure: str) -> str:
    values = {
        (cell.row_label, cell.column_label): cell.value if cell.row_count else None
        for cell in cells
    }
    low, span = _extent(values.values())
    row_labels, column_labels = (
        sorted({labels[axis] for labels in values}) for axis in (0, 1)
    )

    def render_cell(value: float | None) -> str:
        intensity = 0.1 + 0.6 * (value - low) / span if _is_plottable(value) else 0
        return f'<td class="cell" style="--share:{intensity:.0%}">{_escape_text(value)}</td>'

    rows = (
        [
            f"<th>{_escape_text(row)}</th>",
            *(render_cell(values[row, column]) for column in column_labels),
        ]
        for row in row_labels
    )
    return _table([measure, *column_labels], rows)


def _render_prediction_spread(model_name: str, points: Sequence[Row]) -> str:
    """Plot the range and mean of the predictions for each actual popularity. The diagonal marks a perfect fit."""
    points = sorted(points, key=lambda point: point.popularity)
    low, span = _extent(
        value
        for p in points
        for value in (p.popularity, p.min_prediction, p.max_prediction)
    )

    def to_coords(actual: float, predicted: float) -> str:
        return f"{40 + 300 * (actual - low) / span:.1f},{310 - 300 * (predicted - low) / span:.1f}"

    ranges = "".join(
        f'<path class="range" d="M{to_coords(p.popularity, p.min_prediction)} L{to_coords(p.popularity, p.max_prediction)}">'
        f"<title>actual {p.popularity}: mean prediction {p.mean_prediction:.1f}, {p.row_count:,} rows</title></path>"
        for p in points
    )
    means = " ".join(to_coords(p.popularity, p.mean_prediction) for p in points)
    return f"""<figure><svg width="350" height="340" role="img">
<rect class="frame" x="40" y="10" width="300" height="300"/><path class="ideal" d="M40,310 L340,10"/>
{ranges}<polyline class="mean" points="{means}"/>
<g text-anchor="middle"><text x="32" y="324">{low:.0f}</text><text x="190" y="330">actual</text>
<text x="336" y="324">{low + span:.0f}</text><text x="24" y="16">{low + span:.0f}</text>
<text transform="translate(28 160) rotate(-90)">predicted</text></g></svg>
<figcaption>{escape(model_name)}: mean and range; dashes mark a perfect fit</figcaption></figure>"""


def _render_note(text: str) -> str:
    return f'<p class="note">{escape(text)}</p>'


def _render_section(title: str, body: str) -> str:
    return f"<section><h2>{escape(title)}</h2>{body}</section>"


def _table(headers: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    head = "".join(f"<th>{escape(header)}</th>" for header in headers)
    body = "".join(f"<tr>{''.join(cells)}</tr>\n" for cells in rows)
    return f"<table><thead><tr>{head}</tr></thead><tbody>\n{body}</tbody></table>"


def _escape_text(value: float | str | None) -> str:
    if isinstance(value, float):
        return f"{value:.{PREVIEW_DECIMALS}f}".rstrip("0").rstrip(".")
    return escape(value or "")


def _is_plottable(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _extent(values: Iterable[float | None]) -> tuple[float, float]:
    """Return the minimum and span (max - min) of the finite values. A zero span is replaced with 1."""
    plottable = list(filter(_is_plottable, values)) or [0]
    return min(plottable), max(plottable) - min(plottable) or 1

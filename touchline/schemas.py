"""Table specs for the Silver and Gold layers: schema, key, and comments.

Column comments live in each field's metadata under ``comment``, which is
where Spark's catalog keeps them, so creating a table from a spec documents
it at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    comment: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _fields(cols: list[tuple[str, str, str | None]]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, _TYPES[t], True, {"comment": c} if c else {}) for n, t, c in cols]
    )


def spec(layer: str, name: str, keys: tuple[str, ...], comment: str, cols) -> TableSpec:
    return TableSpec(layer, name, _fields(cols), keys, comment)


MATCH_COLUMNS = [
    ("match_id", "string", "Key: SHA-256 of date|home_team|away_team|tournament_clean|home_score|away_score."),
    ("date", "date", "Match date, parsed from yyyy-MM-dd or dd/MM/yyyy."),
    ("home_team", "string", "Home team: casing repaired, then renamed to its current name for the date."),
    ("away_team", "string", "Away team: casing repaired, then renamed to its current name for the date."),
    ("home_score", "int", "Home goals; NULL when the source had no integer score (unplayed or unknown)."),
    ("away_score", "int", "Away goals; NULL when the source had no integer score (unplayed or unknown)."),
    ("tournament_clean", "string", "Competition name with outer spaces removed."),
    ("city", "string", "Host city, trimmed."),
    ("country", "string", "Host country, trimmed."),
    ("neutral", "boolean", "True when played on neutral ground; NULL when the source value is not TRUE/FALSE."),
    ("result_home", "string", "W, D or L for the home side; NULL when a score is missing."),
    ("result_away", "string", "W, D or L for the away side; NULL when a score is missing."),
    ("is_world_cup", "boolean", "True for FIFA World Cup final-tournament matches (qualifiers excluded)."),
    ("had_shootout", "boolean", "True when a penalty shootout record matches the date and both teams."),
    ("shootout_winner", "string", "Shootout winner, canonical current name; NULL without a shootout."),
    ("year", "int", "Calendar year of the match."),
    ("decade", "int", "Year floored to tens, e.g. 1990 for 1990-1999."),
]

GOAL_COLUMNS = [
    ("goal_id", "string", "Key: SHA-256 of date|home|away|team|scorer|minute or NA|own_goal|penalty."),
    ("date", "date", "Match date."),
    ("home_team", "string", "Home team, canonical current name."),
    ("away_team", "string", "Away team, canonical current name."),
    ("team", "string", "Team credited with the goal, canonical current name."),
    ("scorer", "string", "Player name, trimmed."),
    ("minute", "int", "Minute of the goal; NULL when unknown."),
    ("own_goal", "boolean", "True for an own goal."),
    ("penalty", "boolean", "True for a penalty kick."),
    ("year", "int", "Calendar year of the match."),
]

ROSTER_COLUMNS = [
    ("team", "string", "Team name as given on the roster, trimmed."),
    ("group_name", "string", "Group letter A to L."),
    ("confederation", "string", "Confederation code."),
    ("fifa_ranking", "int", "Ranking position."),
    ("is_host", "boolean", "True for a host nation."),
]

TEAM_STATS_COLUMNS = [
    ("team", "string", "Team, canonical current name."),
    ("matches_played", "bigint", "Played matches (both scores known)."),
    ("wins", "bigint", "Matches won."),
    ("draws", "bigint", "Matches drawn (a shootout does not change a draw)."),
    ("losses", "bigint", "Matches lost."),
    ("win_pct", "double", "wins / matches_played, 0..1, 4 places."),
    ("goals_for", "bigint", "Goals scored."),
    ("goals_against", "bigint", "Goals conceded."),
    ("goal_difference", "bigint", "goals_for - goals_against."),
    ("avg_goals_for", "double", "Goals scored per match, 4 places."),
    ("avg_goals_against", "double", "Goals conceded per match, 4 places."),
    ("clean_sheets", "bigint", "Matches without conceding."),
    ("clean_sheet_pct", "double", "clean_sheets / matches_played, 4 places."),
    ("recent_win_pct_last20", "double", "Win rate over the 20 latest played matches, 4 places."),
    ("first_match", "date", "First played match."),
    ("last_match", "date", "Latest played match."),
    ("wc_appearances", "bigint", "Distinct World Cup years with a played match."),
    ("wc_matches_played", "bigint", "World Cup matches played."),
    ("wc_wins", "bigint", "World Cup matches won."),
    ("wc_win_pct", "double", "wc_wins / wc_matches_played, 4 places; NULL without World Cup matches."),
    ("wc_goals_for", "bigint", "World Cup goals scored."),
    ("wc_goals_against", "bigint", "World Cup goals conceded."),
    ("wc_goal_difference", "bigint", "World Cup goal difference."),
]

_PARTICIPANT_MEASURES = [
    "matches_played", "win_pct", "goals_for", "goals_against", "goal_difference", "avg_goals_for",
    "avg_goals_against", "clean_sheet_pct", "recent_win_pct_last20", "wc_appearances", "wc_matches_played",
    "wc_wins", "wc_win_pct", "wc_goal_difference",
]
_STATS_BY_NAME = {n: (n, t, c) for n, t, c in TEAM_STATS_COLUMNS}
PARTICIPANT_COLUMNS = ROSTER_COLUMNS + [
    ("has_history", "boolean", "True when the team statistics hold this exact name."),
] + [(n, _STATS_BY_NAME[n][1], _STATS_BY_NAME[n][2] + " NULL without history.") for n in _PARTICIPANT_MEASURES]

EDITION_COLUMNS = [
    ("team", "string", "Team, canonical current name."),
    ("wc_year", "int", "World Cup year."),
    ("matches_played", "bigint", "Played matches at that edition."),
    ("wins", "bigint", "Wins."),
    ("draws", "bigint", "Draws."),
    ("losses", "bigint", "Losses."),
    ("goals_for", "bigint", "Goals scored."),
    ("goals_against", "bigint", "Goals conceded."),
    ("goal_difference", "bigint", "goals_for - goals_against."),
]

DQ_COLUMNS = [
    ("table_name", "string", "Checked table."),
    ("rule", "string", "Rule name."),
    ("criticality", "string", "error (must pass) or warn (advisory)."),
    ("metric_value", "bigint", "Measured value: a row count, a distinct count or a violation count."),
    ("passed", "boolean", "Outcome of the rule."),
    ("checked_at", "timestamp", "Time of the run that recorded this outcome."),
]

NAME_MAP = spec(
    "silver", "_team_name_map", ("raw_name",),
    "Canonical team-name map repairing casing corruption: raw_name -> canonical_name, "
    "built from every team-name column of the raw results, goals and shootouts.",
    [("raw_name", "string", None), ("canonical_name", "string", None)],
)
SILVER_MATCHES = spec(
    "silver", "silver_match_results", ("match_id",),
    "Clean match results from 1930 onwards, one row per deduplicated report, keyed by match_id.",
    MATCH_COLUMNS,
)
MATCH_MASTER = spec(
    "silver", "match_master", ("match_id",),
    "Every real match once, with its latest reported score, keyed by match_id.",
    MATCH_COLUMNS,
)
SCORE_HISTORY = spec(
    "silver", "match_score_history", ("valid_from",),
    "Every score that a match was reported with and the reports between which it held.",
    [("date", "date", "Match date."), ("home_team", "string", "Home team, current name."), ("away_team", "string", "Away team, current name."),
     ("home_score", "int", None), ("away_score", "int", None), ("valid_from", "bigint", "First report with this score."),
     ("valid_to", "bigint", "First report with the next score; NULL for the score that holds."), ("reports", "bigint", "Reports with this score in the period.")],
)
SILVER_GOALS = spec(
    "silver", "silver_goalscorers", ("goal_id",),
    "Clean goal events from 1930 onwards with canonical current team names, keyed by goal_id.",
    GOAL_COLUMNS,
)
SILVER_ROSTER = spec(
    "silver", "silver_wc2026_fixture", ("team",),
    "The 48 teams of the 2026 World Cup, typed and trimmed.",
    ROSTER_COLUMNS,
)
SILVER_DQ = spec("silver", "_dq_results", ("table_name", "rule"), "Latest outcome of each Silver rule.", DQ_COLUMNS)
MATCH_FACT = spec(
    "gold", "fct_match_results", ("match_id",), "Match fact: the clean match table promoted unchanged.",
    MATCH_COLUMNS,
)
WORLD_CUP_FACT = spec(
    "gold", "fct_wc_only", ("match_id",),
    "World Cup final-tournament matches only, unplayed fixtures included.",
    MATCH_COLUMNS,
)
TEAM_STATS = spec(
    "gold", "dim_team_stats", ("team",),
    "Career record of every team over played matches, with recent form and World Cup pedigree.",
    TEAM_STATS_COLUMNS,
)
PARTICIPANTS = spec(
    "gold", "fct_wc2026_participants", ("team",),
    "The 2026 roster with each team's history measures.",
    PARTICIPANT_COLUMNS,
)
TEAM_EDITIONS = spec(
    "gold", "dim_wc_team_edition", ("team", "wc_year"),
    "Outcomes and goals of each team at each World Cup edition it played.",
    EDITION_COLUMNS,
)
TEAM_DAYS = spec(
    "gold", "_team_day_totals", ("team", "date"),
    "Sums over each team's played matches of a day, from which its career record is put together.",
    [("team", "string", "Team, canonical current name."), ("date", "date", "Match date.")] + [
        (n, "bigint", None) for n in ("matches", "wins", "draws", "losses", "goals_for", "goals_against", "clean_sheets",
                                      "wc_matches", "wc_wins", "wc_goals_for", "wc_goals_against")],
)
GOLD_DQ = spec("gold", "_dq_results", ("table_name", "rule"), "Latest outcome of each Gold rule.", DQ_COLUMNS)

_RAW_TEXT = [(c, "string", f"Raw {c} text as delivered.") for c in (
    "date", "home_team", "away_team", "home_score", "away_score", "tournament", "city", "country", "neutral")]
QUARANTINE = spec(
    "bronze", "results_quarantine", (), "Raw results rows failing validation, with every reason.",
    _RAW_TEXT + [("reasons", "array<string>", "Sorted reason codes.")],
)
ACCEPTED = spec("bronze", "results_accepted", (), "Raw results rows passing every validation check.", _RAW_TEXT)

SILVER_TABLES = (NAME_MAP, SILVER_MATCHES, SILVER_GOALS, SILVER_ROSTER)
GOLD_TABLES = (MATCH_FACT, WORLD_CUP_FACT, TEAM_STATS, PARTICIPANTS, TEAM_EDITIONS)
ALL_SPECS = SILVER_TABLES + (SILVER_DQ,) + GOLD_TABLES + (GOLD_DQ,)

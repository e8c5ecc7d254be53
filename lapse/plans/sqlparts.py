"""Shared pieces of the DuckDB reference queries.

The reference queries restate each report's definition in plain SQL, written
independently of the Spark plans, so that tests can compare the two.
"""

from __future__ import annotations

# Deduplicated account days: the latest delivery per (account_id, dt).
DEDUPED_DAYS_CTE = """
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT account_id, dt, app_id, device_id, mac, attrs, role_level, login_cnt, online_dur,
           recharge_cnt, recharge, loaded_at,
           count(*) OVER (PARTITION BY account_id, dt)::BIGINT AS copies,
           row_number() OVER (PARTITION BY account_id, dt ORDER BY
             loaded_at DESC NULLS LAST, login_cnt DESC NULLS LAST, online_dur DESC NULLS LAST,
             recharge_cnt DESC NULLS LAST, recharge DESC NULLS LAST, role_level DESC NULLS LAST,
             device_id DESC NULLS LAST, mac DESC NULLS LAST) AS rn
    FROM player_days WHERE user_type = 'account'
  ) WHERE rn = 1
)"""

# The decoded panel of application 100001.
PANEL_CTE = DEDUPED_DAYS_CTE + """,
panel AS (
  SELECT account_id, dt, app_id,
         coalesce(role_level, 0)::BIGINT AS role_level,
         coalesce(login_cnt, 0)::BIGINT AS login_cnt,
         coalesce(online_dur, 0)::BIGINT AS online_dur,
         coalesce(recharge_cnt, 0)::BIGINT AS recharge_cnt,
         coalesce(recharge, 0)::BIGINT AS recharge,
         CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(attrs['first_login_date'] AS DATE) END AS first_login_date
  FROM deduped WHERE app_id = '100001'
)"""


def slot_list(metric: str, n: int, source: str = "slot") -> str:
    """``[coalesce(max(metric at slot 0), 0), ...]`` for ``n`` slots."""
    parts = [f"coalesce(max(CASE WHEN {source} = {i} THEN {metric} END), 0)::BIGINT" for i in range(n)]
    return "[" + ", ".join(parts) + "]"


def windows_cte(start: str, end: str, n: int = 7, panel: str = "panel", name: str = "win",
                metrics: tuple[str, ...] = ("online_dur", "login_cnt", "recharge_cnt", "recharge")) -> str:
    """Window rows over ``panel`` for starts in ``[start, end]``."""
    cols = ",\n         ".join(f"{slot_list(m, n)} AS {m}" for m in metrics)
    return f"""
{name} AS (
  SELECT account_id, window_start,
         arg_max(role_level, dt) AS role_level,
         {cols}
  FROM (
    SELECT p.*, s.i AS slot, (p.dt - s.i::INTEGER) AS window_start
    FROM {panel} p CROSS JOIN range(0, {n}) s(i)
  ) x
  WHERE window_start BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY account_id, window_start
)"""


def low_level_exists(start: str, end: str, n: int = 7, min_level: int = 25, panel: str = "panel",
                     alias: str = "w") -> str:
    """Predicate: the window ``alias`` has a low-level row in its look-back span."""
    return f"""EXISTS (SELECT 1 FROM {panel} q WHERE q.account_id = {alias}.account_id
          AND q.dt BETWEEN greatest(DATE '{start}', {alias}.window_start - {n - 1}) AND {alias}.window_start
          AND q.role_level < {min_level})"""


def active_exists(metric: str, lo: int, hi: int, n: int = 7, threshold: float = 0.5,
                  panel: str = "panel", alias: str = "w") -> str:
    """Predicate: ``metric > threshold`` on some horizon day with offset in ``[lo, hi]``."""
    return f"""EXISTS (SELECT 1 FROM {panel} q WHERE q.account_id = {alias}.account_id
          AND q.dt BETWEEN {alias}.window_start + {n + lo} AND {alias}.window_start + {n + hi}
          AND q.{metric} > {threshold})"""

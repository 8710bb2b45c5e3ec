"""Shared pieces of the reference SQL (DuckDB dialect) that state the
expected results of the jobs over tables registered as views by name."""

# Leading and trailing white space removed.
def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def parse_date(x: str) -> str:
    t = strip(x)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{2,4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') THEN "
        f"try(make_date(CAST(split_part({t}, '/', 1) AS INT) + "
        f"CASE WHEN length(split_part({t}, '/', 1)) <= 3 THEN 1911 ELSE 0 END, "
        f"CAST(split_part({t}, '/', 2) AS INT), CAST(split_part({t}, '/', 3) AS INT))) END"
    )


def campaign_clean(x: str) -> str:
    return f"CASE WHEN strpos({x}, '-') > 0 THEN split_part({x}, '-', 2) ELSE {x} END"


def payment_clean(x: str) -> str:
    return f"CASE WHEN strpos({x}, '-') > 0 THEN split_part({x}, '-', 1) ELSE {x} END"


def first_char(x: str) -> str:
    t = strip(x)
    return f"CASE WHEN length({t}) > 0 THEN substr({t}, 1, 1) END"


GIFTS_CTE = f"""gifts AS (
  SELECT *, {parse_date('date_raw')} AS donation_date FROM donations
), surviving AS (
  SELECT * FROM gifts
  WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 10
)"""

DAYS_CTE = GIFTS_CTE + """, days AS (
  SELECT s.donor_id, s.donation_date, d.gifts, d.amount, s.row_id, s.receipt_id, s.campaign, s.payment
  FROM (SELECT donor_id, donation_date, count(*) AS gifts, median(amount) AS amount,
               min(row_id) AS first_row_id
        FROM surviving GROUP BY donor_id, donation_date) d
  JOIN surviving s ON s.row_id = d.first_row_id
)"""

HISTORY_CTE = DAYS_CTE + f""", hist AS (
  SELECT *,
    {campaign_clean('campaign')} AS campaign_clean,
    {payment_clean('payment')} AS payment_clean,
    count(*) OVER (PARTITION BY donor_id) AS freq,
    row_number() OVER w AS curr_freq,
    lag(donation_date) OVER w AS last_donation_date,
    CAST(donation_date - lag(donation_date) OVER w AS INT) AS last_donation_interval,
    lead(donation_date) OVER w AS next_donation_date,
    CAST(lead(donation_date) OVER w - donation_date AS INT) AS next_donation_interval,
    month(donation_date) - lag(month(donation_date)) OVER w AS last_month_diff,
    lead(month(donation_date)) OVER w - month(donation_date) AS next_month_diff,
    row_number() OVER (PARTITION BY donor_id, year(donation_date), month(donation_date)
                       ORDER BY donation_date) AS month_cum,
    lag(year(donation_date) * 12 + month(donation_date)) OVER w AS prev_ym,
    avg(amount) OVER p AS prev_money_avg,
    quantile_cont(amount, 0.5) OVER p AS prev_money_med,
    stddev_pop(amount) OVER p AS prev_money_std
  FROM days
  WINDOW w AS (PARTITION BY donor_id ORDER BY donation_date),
         p AS (PARTITION BY donor_id ORDER BY donation_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

FEATURES_CTE = HISTORY_CTE + """, gm AS (SELECT avg(next_donation_interval) AS m FROM hist),
cs AS (SELECT campaign_clean, sum(next_donation_interval) AS s, count(next_donation_interval) AS n,
              median(next_donation_interval) AS med
       FROM hist WHERE campaign_clean IS NOT NULL GROUP BY campaign_clean),
ps AS (SELECT payment_clean, sum(next_donation_interval) AS s, count(next_donation_interval) AS n,
              median(next_donation_interval) AS med
       FROM hist WHERE payment_clean IS NOT NULL GROUP BY payment_clean),
feat AS (
  SELECT h.*,
    CAST(h.donation_date - DATE '1970-01-01' AS INT) AS epoch_day,
    CASE WHEN isodow(h.donation_date) <= 5 THEN 0 ELSE 1 END AS is_weekday_ohe_0,
    CASE WHEN isodow(h.donation_date) <= 5 THEN 1 ELSE 0 END AS is_weekday_ohe_1,
    CASE WHEN h.month_cum = 1 AND (h.next_month_diff IN (0, 1) OR h.last_month_diff IN (-11, 0, 1))
         THEN 1 ELSE 0 END AS monthly_donation,
    CASE WHEN cs.n >= 2 THEN (cs.s - h.next_donation_interval) / (cs.n - 1) ELSE gm.m END AS campaign_looe,
    CASE WHEN ps.n >= 2 THEN (ps.s - h.next_donation_interval) / (ps.n - 1) ELSE gm.m END AS payment_looe,
    CAST(cs.med AS DOUBLE) AS campaign_bte,
    CAST(ps.med AS DOUBLE) AS payment_bte
  FROM hist h CROSS JOIN gm
  LEFT JOIN cs ON h.campaign_clean = cs.campaign_clean
  LEFT JOIN ps ON h.payment_clean = ps.payment_clean
)"""

# Background with exact copies counted once and conflicting donors removed,
# plus the derived area and gender labels.
BACKGROUND_CTE = f"""bg_rows AS (
  SELECT DISTINCT donor_id, gender_raw, postal_code, birth_ym, donor_type, created_at FROM donors
), bg AS (
  SELECT *, {first_char('postal_code')} AS city, {first_char('gender_raw')} AS gender FROM bg_rows
  WHERE donor_id IN (SELECT donor_id FROM bg_rows GROUP BY donor_id HAVING count(*) = 1)
)"""


def mode_of(table: str, column: str, out: str) -> str:
    """Per donor, the most frequent non-null value; ties to the smallest."""
    return f"""{out} AS (
  SELECT donor_id, v AS {out} FROM (
    SELECT donor_id, v, row_number() OVER (PARTITION BY donor_id ORDER BY n DESC, v ASC) AS r
    FROM (SELECT donor_id, {column} AS v, count(*) AS n FROM {table}
          WHERE {column} IS NOT NULL GROUP BY donor_id, {column})
  ) WHERE r = 1
)"""


PROFILE_CTE = FEATURES_CTE + ", " + mode_of("feat", "campaign_clean", "campaign_mode") + ", " + mode_of(
    "feat", "payment_clean", "payment_mode"
) + """, prof AS (
  SELECT f.donor_id,
    avg(freq) AS freq_mean,
    any_value(cm.campaign_mode) AS campaign_mode,
    any_value(pm.payment_mode) AS payment_mode,
    CAST(median(amount) AS DOUBLE) AS amount_median, avg(amount) AS amount_mean,
    stddev_pop(amount) AS amount_std,
    CAST(median(epoch_day) AS DOUBLE) AS epoch_day_median, avg(epoch_day) AS epoch_day_mean,
    stddev_pop(epoch_day) AS epoch_day_std,
    avg(monthly_donation) AS monthly_donation_mean,
    avg(campaign_looe) AS campaign_looe_mean, avg(payment_looe) AS payment_looe_mean,
    avg(campaign_bte) AS campaign_bte_mean, avg(payment_bte) AS payment_bte_mean,
    avg(is_weekday_ohe_0) AS is_weekday_ohe_0_mean, avg(is_weekday_ohe_1) AS is_weekday_ohe_1_mean
  FROM feat f LEFT JOIN campaign_mode cm ON f.donor_id = cm.donor_id
  LEFT JOIN payment_mode pm ON f.donor_id = pm.donor_id
  GROUP BY f.donor_id
)"""

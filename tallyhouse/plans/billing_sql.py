"""DuckDB SQL reference queries for ``billing`` over its default months, at daily grain where that is simpler."""

_SPANS_CTES = """
months AS (
    SELECT strftime(start, '%Y-%m') AS month, start::DATE AS first_day, last_day(start) AS last_day,
           day(last_day(start))::INT AS days_in_month
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(start)
),
periods AS (
    SELECT user_id, customer_id, activated_on, coalesce(deactivated_on, DATE '9999-12-31') AS last_on
    FROM subscription_users WHERE activated_on <= last_on
),
spans AS (
    SELECT user_id, customer_id, month, greatest(activated_on, first_day) AS start_date,
           least(last_on, last_day) AS end_date, (end_date - start_date + 1)::INT AS days, days_in_month
    FROM periods JOIN months ON activated_on <= last_day AND last_on >= first_day
)"""

_BILLS_CTES = f"""{_SPANS_CTES},
accounts AS (FROM subscriptions FULL JOIN (SELECT DISTINCT customer_id FROM subscription_users) USING (customer_id)),
used AS (SELECT customer_id, month, sum(days) AS days FROM spans GROUP BY ALL),
bills AS (
    SELECT customer_id, subscription_id, month, days_in_month, monthly_price_in_cents::HUGEINT AS price,
           coalesce(days, 0)::BIGINT AS user_days,
           CASE WHEN subscription_id IS NULL OR user_days = 0 THEN 0
                ELSE sign(price) * ((2 * abs(price) * user_days + days_in_month) // (2 * days_in_month))
           END::BIGINT AS charge_cents
    FROM (SELECT *, unnest((SELECT list(month) FROM months)) AS month FROM accounts)
    JOIN months USING (month) LEFT JOIN used USING (customer_id, month)
)"""

_USER_DAYS_CTES = f"""{_SPANS_CTES},
user_days AS (SELECT *, start_date + unnest(range(days))::INT AS day FROM spans)"""

ACTIVE_SPANS = f"WITH {_SPANS_CTES} SELECT * FROM spans"

MONTHLY_CHARGES = f"WITH {_BILLS_CTES} SELECT customer_id, subscription_id, month, user_days, charge_cents FROM bills"

PRORATED_CHARGES = f"""
WITH {_SPANS_CTES}
SELECT subscription_id, user_id, month, days, days / days_in_month AS ratio, monthly_price_in_cents * ratio AS cents
FROM spans JOIN subscriptions USING (customer_id)"""

BILLING_TRUE_UP = f"""
WITH {_BILLS_CTES},
opening AS (SELECT customer_id, month, count(*) AS n FROM spans WHERE day(start_date) = 1 GROUP BY ALL)
SELECT subscription_id, month, customer_id, (price * coalesce(n, 0))::BIGINT AS advance_cents,
       charge_cents AS final_cents, final_cents - advance_cents AS adjustment_cents
FROM bills LEFT JOIN opening USING (customer_id, month) WHERE adjustment_cents != 0"""

INVOICE_LINES = f"""
WITH {_BILLS_CTES},
shares AS (
    SELECT *, abs(price) * days // days_in_month AS cents, abs(price) * days % days_in_month AS remainder
    FROM bills JOIN (SELECT customer_id, month, user_id, sum(days)::BIGINT AS days FROM spans GROUP BY ALL)
    USING (customer_id, month) WHERE price IS NOT NULL
)
SELECT subscription_id, month, user_id, days,
       (sign(price) * (cents + (
           row_number() OVER (bill ORDER BY remainder DESC, user_id) <= abs(charge_cents) - sum(cents) OVER bill
       )::INT))::BIGINT AS line_cents
FROM shares WINDOW bill AS (PARTITION BY subscription_id, month)"""

REVENUE_MOVEMENT = f"""
WITH {_BILLS_CTES},
revenue AS (SELECT customer_id, month, coalesce(sum(charge_cents), 0) AS cents FROM bills GROUP BY ALL)
SELECT b.month,
       CASE WHEN a.cents = 0 THEN 'new' WHEN b.cents = 0 THEN 'lost'
            ELSE ['down', 'flat', 'up'][2 + sign(b.cents - a.cents)] END AS movement,
       count(*) AS n_customers, sum(a.cents)::BIGINT AS previous_cents, sum(b.cents)::BIGINT AS current_cents
FROM revenue a JOIN revenue b
  ON a.customer_id = b.customer_id AND b.month = strftime((a.month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m')
WHERE a.cents != 0 OR b.cents != 0 GROUP BY ALL"""

DAILY_ACTIVE_USERS = f"""
WITH {_USER_DAYS_CTES}
SELECT customer_id, day, count(*) AS n_users, count(DISTINCT user_id) AS n_distinct_users FROM user_days GROUP BY ALL"""

DOUBLE_BILLED_SEATS = f"""
WITH {_USER_DAYS_CTES}
SELECT customer_id, user_id, month, count(*) FILTER (day = start_date) AS n_spans, count(*) AS billed_days,
       count(DISTINCT day) AS distinct_days, billed_days - distinct_days AS excess_days
FROM user_days GROUP BY customer_id, user_id, month HAVING excess_days > 0"""

SEAT_COHORT_RETENTION = f"""
WITH {_SPANS_CTES},
seats AS (SELECT customer_id, user_id, strftime(min(activated_on), '%Y-%m') AS cohort FROM periods GROUP BY ALL),
active AS (SELECT DISTINCT customer_id, user_id, month, true AS is_active FROM spans)
SELECT cohort, month, count(*) AS n_seats, count(is_active) AS n_active, n_active / n_seats AS retention
FROM (FROM seats JOIN months ON month >= cohort) LEFT JOIN active USING (customer_id, user_id, month)
GROUP BY cohort, month"""

"""Result SQL (DuckDB dialect) for the jobs in ``jobs.py``.

Each constant states, over the source tables registered as views under
their own names, what the job of the same name returns; the tests compare
the Spark job with it.  Shared pieces (current rentals, unique payments,
the wide extract) are composed once below.  Cutoff years follow the jobs'
default, the current calendar year.
"""

from __future__ import annotations

# Java's white-space class \s, written out (DuckDB's \s lacks \x0B).
_WS = r"[ \t\n\x0B\f\r]+"
_CLEAN_TITLE = rf"regexp_full_match(regexp_replace(title, '{_WS}', '', 'g'), '[a-zA-Z0-9]{{3,60}}')"
_WINDOW = "rental_date BETWEEN TIMESTAMP '2005-05-16 00:00:00' AND TIMESTAMP '2005-08-24 00:00:00'"
_GOLD_CITIES = (
    "'Aurora', 'London', 'Saint-Denis', 'Cape Coral', 'Molodetno', 'Tanza', 'Changzhou', "
    "'Ourense (Orense)'"
)

_CURRENT = """current_rental AS (
    SELECT * FROM rental
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)"""
_PAYMENTS = "unique_payment AS (SELECT DISTINCT * FROM payment)"

# (expression, output name) of the wide extract, in its column order.
_EXTRACT_COLUMNS = [
    ("r.rental_id", "rental_id"),
    ("r.rental_date", "rental_date"),
    ("r.return_date", "return_date"),
    ("r.last_update", "last_rental_update"),
    ("r.customer_id", "customer_id"),
    ("c.first_name", "first_name"),
    ("c.last_name", "last_name"),
    ("c.email", "email"),
    ("c.activebool", "activebool"),
    ("c.active", "active"),
    ("c.create_date", "create_date"),
    ("c.last_update", "last_customer_update"),
    ("c.address_id", "address_id"),
    ("a.address", "address"),
    ("a.address2", "address2"),
    ("a.district", "district"),
    ("a.postal_code", "postal_code"),
    ("a.phone", "phone"),
    ("a.last_update", "last_address_update"),
    ("a.city_id", "city_id"),
    ("ci.city", "city"),
    ("p.payment_id", "payment_id"),
    ("p.amount", "amount"),
    ("p.payment_date", "payment_date"),
    ("i.inventory_id", "inventory_id"),
    ("i.last_update", "last_inventory_update"),
    ("cat.name", "category_name"),
    ("f.film_id", "film_id"),
    ("f.title", "title"),
    ("f.description", "description"),
    ("f.release_year", "release_year"),
    ("f.language_id", "language_id"),
    ("f.rental_duration", "rental_duration"),
    ("f.rental_rate", "rental_rate"),
    ("f.length", "length"),
    ("f.replacement_cost", "replacement_cost"),
    ("f.rating", "rating"),
    ("f.last_update", "last_update"),
    ("f.special_features", "special_features"),
    ("f.fulltext", "fulltext"),
]
_EXTRACT_NAMES = [name for _, name in _EXTRACT_COLUMNS]
_AUDIT = ("last_rental_update", "last_customer_update", "last_address_update", "last_inventory_update")

_JOINS = """FROM current_rental r
LEFT JOIN customer_account c ON r.customer_id = c.customer_id
LEFT JOIN address a ON c.address_id = a.address_id
LEFT JOIN city ci ON a.city_id = ci.city_id
LEFT JOIN unique_payment p ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN film_category fc ON f.film_id = fc.film_id
LEFT JOIN category cat ON fc.category_id = cat.category_id"""


def _extract_cte(where: str | None) -> str:
    select = ",\n    ".join(f"{expr} AS {name}" for expr, name in _EXTRACT_COLUMNS)
    rentals = f"(SELECT * FROM current_rental WHERE {where})" if where else "current_rental"
    joins = _JOINS.replace("FROM current_rental r", f"FROM {rentals} r")
    return f"extract AS (\n  SELECT\n    {select}\n  {joins}\n)"


_WITH_EXTRACT = f"WITH {_CURRENT},\n{_PAYMENTS},\n{_extract_cte(_WINDOW)}\n"
_WITH_ALL_EXTRACT = f"WITH {_CURRENT},\n{_PAYMENTS},\n{_extract_cte(None)}\n"

RENTAL_EXTRACT_SQL = _WITH_EXTRACT + "SELECT * FROM extract"

BRONZE_TRANSACTIONS_SQL = (
    _WITH_EXTRACT + "SELECT *, CAST(rental_date AS DATE) AS partition_date FROM extract"
)

BRONZE_WITHOUT_AUDIT_COLUMNS_SQL = (
    _WITH_EXTRACT
    + "SELECT "
    + ", ".join(n for n in _EXTRACT_NAMES if n not in _AUDIT)
    + ", CAST(rental_date AS DATE) AS partition_date FROM extract"
)

BRONZE_INCREMENTAL_MERGE_SQL = (
    _WITH_ALL_EXTRACT + "SELECT *, CAST(rental_date AS DATE) AS partition_date FROM extract"
)

_SILVER_KEEP = (
    f"CAST(activebool AS INTEGER) = active AND release_year < year(current_date) AND {_CLEAN_TITLE}"
)
_BRONZE_NAMES = _EXTRACT_NAMES + ["partition_date"]

SILVER_TRANSACTIONS_SQL = (
    _WITH_EXTRACT
    + "SELECT "
    + ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in _EXTRACT_NAMES)
    + ", CAST(CAST(rental_date AS DATE) AS VARCHAR) AS partition_date"
    + ", '2005-08-24' AS report_date\nFROM extract\nWHERE "
    + _SILVER_KEEP
)

SILVER_REJECT_QUARANTINE_SQL = (
    _WITH_EXTRACT
    + f"""SELECT rental_id, payment_id, film_id, category_name,
       CAST(rental_date AS DATE) AS partition_date,
       CASE WHEN NOT coalesce(CAST(activebool AS INTEGER) = active, false) THEN 'flag_mismatch'
            WHEN NOT coalesce(release_year < year(current_date), false) THEN 'unreleased'
            ELSE 'bad_title' END AS reason
FROM extract
WHERE NOT coalesce({_SILVER_KEEP}, false)"""
)

_WAREHOUSE = [
    ("rental_id", "transactionId"),
    ("rental_date", "transactionDate"),
    ("return_date", "returnDate"),
    ("customer_id", "customerId"),
    ("first_name", "customerName"),
    ("last_name", "customerSurname"),
    ("email", "customerEmail"),
    ("activebool", "activeBool"),
    ("active", "active"),
    ("create_date", "customerJoinDate"),
    ("address_id", "customerAddressId"),
    ("address", "customerAddress"),
    ("address2", "customerAddress2"),
    ("district", "customerDistrict"),
    ("postal_code", "customerPostal"),
    ("phone", "customerPhone"),
    ("city_id", "customerCityId"),
    ("city", "customerCity"),
    ("payment_id", "paymentId"),
    ("amount", "paymentAmount"),
    ("payment_date", "paymentDate"),
    ("inventory_id", "inventoryId"),
    ("category_name", "categoryName"),
    ("film_id", "filmId"),
    ("title", "filmTitle"),
    ("description", "filmDesc"),
    ("release_year", "filmRelease"),
    ("language_id", "filmLanguage"),
    ("rental_duration", "transactionDuration"),
    ("rental_rate", "transactionRate"),
    ("length", "filmLength"),
    ("replacement_cost", "filmCost"),
    ("rating", "filmRating"),
    ("last_update", "filmUpdate"),
    ("special_features", "filmFeatures"),
    ("fulltext", "filmFulltext"),
]


def _gold_column(source: str, name: str) -> str:
    text = f"NULLIF(CAST({source} AS VARCHAR), '')"
    if source in ("postal_code", "address2"):
        text = f"coalesce({text}, 'Not Applicable')"
    return f"{text} AS {name}"


_GOLD_KEEP = (
    f"{_SILVER_KEEP} AND length > 90 AND category_name <> 'Horror' AND city IN ({_GOLD_CITIES})"
)

GOLD_TRANSACTIONS_SQL = (
    _WITH_EXTRACT
    + "SELECT "
    + ", ".join(_gold_column(s, n) for s, n in _WAREHOUSE)
    + ", '2005-08-24' AS reportDate"
    + ", CAST(CAST(rental_date AS DATE) AS VARCHAR) AS partitionDate\nFROM extract\nWHERE "
    + _GOLD_KEEP
)

MEDALLION_INCREMENTAL_REFRESH_SQL = GOLD_TRANSACTIONS_SQL.replace(_WITH_EXTRACT, _WITH_ALL_EXTRACT)

_PERSONAL = ("first_name", "last_name", "email", "address", "address2", "postal_code", "phone")
ERASE_INACTIVE_ACCOUNTS_SQL = (
    f"WITH erased AS (SELECT customer_id AS erased_id FROM customer_account WHERE NOT activebool),\nbronze AS ({BRONZE_TRANSACTIONS_SQL})\n"
    "SELECT * EXCLUDE (erased_id) REPLACE ("
    + ", ".join(f"CASE WHEN erased_id IS NULL THEN {c} END AS {c}" for c in _PERSONAL)
    + ")\nFROM bronze LEFT JOIN erased ON customer_id = erased_id"
)

_PREVIOUS_WINDOW = (
    "rental_date BETWEEN TIMESTAMP '2005-05-09 00:00:00' AND TIMESTAMP '2005-08-17 00:00:00'"
)
_GOLD_COLUMNS = ", ".join(_gold_column(s, n) for s, n in _WAREHOUSE)

GOLD_PARTITION_DIFF_SQL = f"""WITH {_CURRENT},
{_PAYMENTS},
{_extract_cte(_WINDOW)},
{_extract_cte(_PREVIOUS_WINDOW).replace("extract AS", "previous_extract AS", 1)},
after AS (SELECT {_GOLD_COLUMNS}, CAST(CAST(rental_date AS DATE) AS VARCHAR) AS partitionDate
          FROM extract WHERE {_GOLD_KEEP}),
before AS (SELECT {_GOLD_COLUMNS}, CAST(CAST(rental_date AS DATE) AS VARCHAR) AS partitionDate
           FROM previous_extract WHERE {_GOLD_KEEP}),
added AS (SELECT * FROM after EXCEPT ALL SELECT * FROM before),
removed AS (SELECT * FROM before EXCEPT ALL SELECT * FROM after),
days AS (SELECT partitionDate FROM after UNION SELECT partitionDate FROM before)
SELECT d.partitionDate AS partition_date,
       (SELECT count(*) FROM before b WHERE b.partitionDate IS NOT DISTINCT FROM d.partitionDate) AS rows_before,
       (SELECT count(*) FROM after a WHERE a.partitionDate IS NOT DISTINCT FROM d.partitionDate) AS rows_after,
       (SELECT count(*) FROM added x WHERE x.partitionDate IS NOT DISTINCT FROM d.partitionDate) AS added,
       (SELECT count(*) FROM removed x WHERE x.partitionDate IS NOT DISTINCT FROM d.partitionDate) AS removed
FROM days d"""

MEDALLION_RUN_AUDIT_SQL = (
    _WITH_EXTRACT
    + f"""SELECT DATE '2005-08-24' AS as_of, CAST(100 AS INTEGER) AS lookback_days, 'bronze' AS layer,
       count(*) AS rows FROM extract
UNION ALL
SELECT DATE '2005-08-24', 100, 'silver', count(*) FROM extract WHERE {_SILVER_KEEP}
UNION ALL
SELECT DATE '2005-08-24', 100, 'gold', count(*) FROM extract WHERE {_GOLD_KEEP}"""
)

GOLD_CITY_CATEGORY_SUMMARY_SQL = (
    _WITH_EXTRACT
    + f""", gold AS (SELECT * FROM extract WHERE {_GOLD_KEEP}),
paid AS (SELECT DISTINCT city, category_name, payment_id, amount FROM gold WHERE payment_id IS NOT NULL)
SELECT g.city AS customer_city, g.category_name,
       count(DISTINCT g.rental_id) AS rentals,
       count(DISTINCT g.payment_id) AS payments,
       coalesce((SELECT CAST(sum(amount) AS DECIMAL(15,2)) FROM paid
                 WHERE paid.city IS NOT DISTINCT FROM g.city
                   AND paid.category_name IS NOT DISTINCT FROM g.category_name),
                CAST(0 AS DECIMAL(15,2))) AS amount
FROM gold g
GROUP BY g.city, g.category_name"""
)

LAYER_FUNNEL_SQL = (
    _WITH_ALL_EXTRACT
    + f""", steps AS (
  SELECT
    count(*) AS s1,
    count(*) FILTER (WHERE {_WINDOW}) AS s2,
    count(*) FILTER (WHERE {_WINDOW} AND CAST(activebool AS INTEGER) = active) AS s3,
    count(*) FILTER (WHERE {_WINDOW} AND CAST(activebool AS INTEGER) = active
                     AND release_year < year(current_date)) AS s4,
    count(*) FILTER (WHERE {_WINDOW} AND {_SILVER_KEEP}) AS s5,
    count(*) FILTER (WHERE {_WINDOW} AND {_SILVER_KEEP} AND length > 90) AS s6,
    count(*) FILTER (WHERE {_WINDOW} AND {_SILVER_KEEP} AND length > 90
                     AND category_name <> 'Horror') AS s7,
    count(*) FILTER (WHERE {_WINDOW} AND {_GOLD_KEEP}) AS s8
  FROM extract
)
SELECT * FROM (
  SELECT 1 AS step_no, 'joined' AS step, s1 AS rows FROM steps
  UNION ALL SELECT 2, 'window', s2 FROM steps
  UNION ALL SELECT 3, 'flags', s3 FROM steps
  UNION ALL SELECT 4, 'released', s4 FROM steps
  UNION ALL SELECT 5, 'title', s5 FROM steps
  UNION ALL SELECT 6, 'length', s6 FROM steps
  UNION ALL SELECT 7, 'category', s7 FROM steps
  UNION ALL SELECT 8, 'city', s8 FROM steps
)"""
)

# ------------------------------------------------------------- profiles --

DATE_RANGE_PROFILE_SQL = (
    "SELECT min(rental_date) AS min_rental_date, max(rental_date) AS max_rental_date FROM rental"
)

DAILY_COUNTS_SQL = f"""WITH {_CURRENT}
SELECT CAST(rental_date AS DATE) AS day, count(*) AS n
FROM current_rental GROUP BY 1 ORDER BY 1 NULLS LAST"""

ROW_COUNT_SQL = (
    "SELECT count(*) AS row_count, 'Row Count: ' || CAST(count(*) AS VARCHAR) AS message FROM rental"
)

KEY_SKEW_PROFILE_SQL = """WITH total AS (SELECT count(*) AS n FROM rental),
counts AS (
  SELECT 'customer_id' AS column_name, customer_id AS value, count(*) AS rows FROM rental GROUP BY 2
  UNION ALL
  SELECT 'inventory_id', inventory_id, count(*) FROM rental GROUP BY 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) AS rank
  FROM counts
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows, rows / total.n AS share
FROM ranked, total WHERE rank <= 5"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT CAST(rental_date AS DATE) AS day,
         (epoch_us(last_update) - epoch_us(greatest(rental_date, coalesce(return_date, rental_date))))
           AS delay
  FROM rental
)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE delay > 24 * 3600000000) AS late_rows,
       max(delay) / CAST(3600000000 AS DOUBLE) AS max_delay_hours
FROM d GROUP BY day"""

ORPHAN_KEY_REPORT_SQL = f"""WITH {_CURRENT}, {_PAYMENTS}
SELECT 'rental.customer_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL
         AND customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS unmatched_rows
FROM current_rental
UNION ALL
SELECT 'customer_account.address_id', count(*),
       count(*) FILTER (WHERE address_id IS NOT NULL
         AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL))
FROM customer_account
UNION ALL
SELECT 'address.city_id', count(*),
       count(*) FILTER (WHERE city_id IS NOT NULL
         AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL))
FROM address
UNION ALL
SELECT 'rental.inventory_id', count(*),
       count(*) FILTER (WHERE inventory_id IS NOT NULL
         AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL))
FROM current_rental
UNION ALL
SELECT 'inventory.film_id', count(*),
       count(*) FILTER (WHERE film_id IS NOT NULL
         AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL))
FROM inventory
UNION ALL
SELECT 'film_category.category_id', count(*),
       count(*) FILTER (WHERE category_id IS NOT NULL
         AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL))
FROM film_category
UNION ALL
SELECT 'payment.rental_id', count(*),
       count(*) FILTER (WHERE rental_id IS NOT NULL
         AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL))
FROM unique_payment"""

# ---------------------------------------------------------- expressions --

PAYMENT_TOTALS_SQL = """SELECT CAST(sum(amount) AS DECIMAL(15,2)) AS total_amount, count(*) AS n,
       count(rental_id) AS with_rental
FROM payment"""

LARGE_PAYMENTS_OF_STAFF_TWO_SQL = "SELECT * FROM payment WHERE amount > 5 AND staff_id = 2"

PAYMENTS_IN_CENTS_SQL = (
    "SELECT payment_id, customer_id, CAST(amount * 100 AS BIGINT) AS cents FROM payment"
)

ACCOUNTS_WITH_FULL_NAME_SQL = (
    "SELECT *, concat_ws(' ', trim(first_name), trim(last_name)) AS full_name FROM customer_account"
)

INTAKE_CONTRACT_VIOLATIONS_SQL = r"""WITH t AS (
  SELECT created_date,
         created_date IS NOT NULL AND regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(created_date, '%Y-%m-%d') IS NOT NULL AS well_formed
  FROM txn_intake
)
SELECT 'created_date' AS column_name, 'nullability' AS check_name,
       count(*) FILTER (WHERE created_date IS NULL) AS violations FROM t
UNION ALL
SELECT 'created_date', 'format', count(*) FILTER (WHERE created_date IS NOT NULL AND NOT well_formed) FROM t
UNION ALL
SELECT 'created_date', 'rule',
       count(*) FILTER (WHERE well_formed
         AND CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) <= DATE '2025-01-01') FROM t"""

# --------------------------------------------------------------- reports --

PAYMENT_DEDUP_SQL = "SELECT DISTINCT * FROM payment"

DAILY_REVENUE_SQL = f"""WITH {_PAYMENTS}
SELECT CAST(payment_date AS DATE) AS day, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(15,2)) AS revenue,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM unique_payment GROUP BY 1"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
names AS (
  SELECT DISTINCT fc.film_id, cat.name AS category_name
  FROM film_category fc JOIN category cat ON fc.category_id = cat.category_id
),
chain AS (
  SELECT p.payment_id, p.amount, n.category_name
  FROM unique_payment p
  LEFT JOIN current_rental r ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN names n ON i.film_id = n.film_id
)
SELECT category_name, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue
FROM chain GROUP BY category_name"""

CUSTOMER_RENTAL_SUMMARY_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
r AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental,
             max(rental_date) AS last_rental FROM current_rental GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS paid FROM unique_payment GROUP BY 1)
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals, r.first_rental, r.last_rental,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS total_paid
FROM customer_account c
LEFT JOIN r ON c.customer_id = r.customer_id
LEFT JOIN p ON c.customer_id = p.customer_id"""

TOP_FILMS_BY_MONTH_SQL = f"""WITH {_CURRENT},
counts AS (
  SELECT strftime(r.rental_date, '%Y-%m') AS month, f.film_id, f.title, count(*) AS rentals
  FROM current_rental r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rentals DESC, film_id ASC) AS rank
  FROM counts
)
SELECT month, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM ranked WHERE rank <= 10"""

OVERDUE_RENTALS_SQL = f"""WITH {_CURRENT},
d AS (
  SELECT r.rental_id, r.customer_id, f.film_id, r.rental_date, r.return_date,
         r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date
  FROM current_rental r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id
)
SELECT rental_id, customer_id, film_id, rental_date, due_date,
       CAST(floor((epoch_us(TIMESTAMP '2005-08-24 00:00:00') - epoch_us(due_date)) / 86400000000) AS INTEGER)
         AS days_overdue
FROM d
WHERE rental_date <= TIMESTAMP '2005-08-24 00:00:00'
  AND due_date < TIMESTAMP '2005-08-24 00:00:00'
  AND (return_date IS NULL OR return_date > TIMESTAMP '2005-08-24 00:00:00')"""

UNPAID_RENTALS_SQL = f"""WITH {_CURRENT}
SELECT rental_id, customer_id, rental_date FROM current_rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)"""

INVENTORY_UTILIZATION_SQL = f"""WITH {_CURRENT},
u AS (SELECT inventory_id, count(*) AS rentals, count(DISTINCT customer_id) AS distinct_customers,
             max(rental_date) AS last_rental FROM current_rental GROUP BY 1)
SELECT i.inventory_id, i.film_id, coalesce(u.rentals, 0) AS rentals,
       coalesce(u.distinct_customers, 0) AS distinct_customers, u.last_rental
FROM inventory i LEFT JOIN u ON i.inventory_id = u.inventory_id"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM unique_payment
      WHERE rental_id IS NOT NULL GROUP BY 1),
rows AS (
  SELECT r.rental_id, f.rental_rate AS expected, coalesce(p.payments, 0) AS payments,
         CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid
  FROM current_rental r
  LEFT JOIN p ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
)
SELECT *, CASE WHEN payments = 0 THEN 'unpaid' WHEN expected IS NULL THEN 'no_rate'
               WHEN paid < expected THEN 'short' WHEN paid = expected THEN 'exact' ELSE 'over' END AS status
FROM rows"""

STORE_DAILY_SUMMARY_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
p AS (SELECT rental_id, sum(amount) AS paid FROM unique_payment WHERE rental_id IS NOT NULL GROUP BY 1)
SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(15,2)) AS revenue
FROM current_rental r
LEFT JOIN p ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2"""

RENTAL_RETURN_PUNCTUALITY_SQL = f"""WITH {_CURRENT},
d AS (
  SELECT i.store_id, strftime(r.rental_date, '%Y-%m') AS month, r.return_date IS NULL AS open,
         r.return_date <= r.rental_date + f.rental_duration * INTERVAL 1 DAY AS on_time
  FROM current_rental r
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
)
SELECT store_id, month, count(*) AS rentals,
       count(*) FILTER (WHERE on_time) AS on_time,
       count(*) FILTER (WHERE NOT open AND NOT on_time) AS late,
       count(*) FILTER (WHERE open) AS not_returned,
       count(*) FILTER (WHERE NOT open AND on_time IS NULL) AS no_due_date
FROM d GROUP BY 1, 2"""

STAFF_MONTHLY_PERFORMANCE_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
handled AS (SELECT staff_id, strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals
            FROM current_rental GROUP BY 1, 2),
taken AS (SELECT staff_id, strftime(payment_date, '%Y-%m') AS month, count(*) AS payments,
                 sum(amount) AS revenue
          FROM unique_payment GROUP BY 1, 2)
SELECT coalesce(h.staff_id, t.staff_id) AS staff_id, coalesce(h.month, t.month) AS month,
       coalesce(h.rentals, 0) AS rentals, coalesce(t.payments, 0) AS payments,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(15,2)) AS revenue
FROM handled h FULL OUTER JOIN taken t ON h.staff_id = t.staff_id AND h.month = t.month"""

CUSTOMER_CHURN_FLAGS_SQL = f"""WITH {_CURRENT}, {_PAYMENTS},
last AS (SELECT customer_id, max(rental_date) AS last_rental FROM current_rental
         WHERE rental_date <= TIMESTAMP '2005-08-24 00:00:00' GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS paid FROM unique_payment GROUP BY 1),
d AS (
  SELECT c.customer_id, l.last_rental,
         CAST(floor((epoch_us(TIMESTAMP '2005-08-24 00:00:00') - epoch_us(l.last_rental))
                    / 86400000000) AS INTEGER) AS days_since_last_rental,
         CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS total_paid
  FROM customer_account c
  LEFT JOIN last l ON c.customer_id = l.customer_id
  LEFT JOIN paid p ON c.customer_id = p.customer_id
)
SELECT *, CASE WHEN last_rental IS NULL THEN 'never' WHEN days_since_last_rental > 30 THEN 'lapsed'
               ELSE 'active' END AS status
FROM d"""

# ------------------------------------------------------- column rewrites --

FILM_PEAK_DEMAND_SQL = f"""WITH {_CURRENT},
held AS (SELECT i.store_id, i.film_id, r.rental_date AS since, r.return_date AS until
         FROM current_rental r JOIN inventory i USING (inventory_id)
         WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
load AS (SELECT store_id, film_id, moment, sum(sum(change)) OVER (PARTITION BY store_id, film_id ORDER BY moment) AS held
         FROM (SELECT store_id, film_id, since AS moment, 1 AS change FROM held
               UNION ALL SELECT store_id, film_id, until, -1 FROM held WHERE until IS NOT NULL)
         GROUP BY 1, 2, 3),
peak AS (SELECT store_id, film_id, held AS peak_out, moment AS peak_at FROM load
         QUALIFY row_number() OVER (PARTITION BY store_id, film_id ORDER BY held DESC, moment) = 1)
SELECT store_id, film_id, c.copies, CAST(coalesce(peak_out, 0) AS BIGINT) AS peak_out, peak_at
FROM (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2) c LEFT JOIN peak USING (store_id, film_id)"""

FILMS_RENTED_TOGETHER_SQL = f"""WITH {_CURRENT},
rented AS (SELECT DISTINCT r.customer_id, i.film_id
           FROM current_rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)),
sizes AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_accounts
          FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2),
scored AS (SELECT p.*, shared_accounts / (s.n + o.n - shared_accounts) AS similarity
           FROM pairs p JOIN sizes s USING (film_id) JOIN sizes o ON o.film_id = other_film_id)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id) AS INTEGER) AS rank,
       other_film_id, shared_accounts, similarity
FROM scored QUALIFY rank <= 10"""

PAYMENTS_WITH_REPORT_DATE_SQL = "SELECT *, '2005-08-24' AS report_date FROM payment"

ADDRESSES_BLANK_TO_NULL_SQL = """SELECT address_id, NULLIF(address, '') AS address,
       NULLIF(address2, '') AS address2, NULLIF(district, '') AS district, city_id,
       NULLIF(postal_code, '') AS postal_code, NULLIF(phone, '') AS phone, last_update
FROM address"""

ADDRESSES_WITH_DEFAULTS_SQL = """SELECT address_id, NULLIF(address, '') AS address,
       coalesce(NULLIF(address2, ''), 'Not Applicable') AS address2, NULLIF(district, '') AS district,
       city_id, coalesce(NULLIF(postal_code, ''), 'Not Applicable') AS postal_code,
       NULLIF(phone, '') AS phone, last_update
FROM address"""

ACCOUNTS_WITH_WAREHOUSE_NAMES_SQL = """SELECT customer_id AS customerId, store_id,
       first_name AS customerName, last_name AS customerSurname, email AS customerEmail,
       address_id AS customerAddressId, activebool AS activeBool, create_date AS customerJoinDate,
       last_update AS filmUpdate, active
FROM customer_account"""

RENTALS_WITH_PARTITION_DATE_SQL = (
    "SELECT *, CAST(rental_date AS DATE) AS partition_date FROM rental"
)

ACCOUNTS_AS_TEXT_SQL = """SELECT CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(store_id AS VARCHAR) AS store_id, first_name, last_name, email,
       CAST(address_id AS VARCHAR) AS address_id, CAST(activebool AS VARCHAR) AS activebool,
       CAST(create_date AS VARCHAR) AS create_date, CAST(last_update AS VARCHAR) AS last_update,
       CAST(active AS VARCHAR) AS active
FROM customer_account"""

# ----------------------------------------------------------------- joins --

RENTAL_GEOGRAPHY_SQL = f"""WITH {_CURRENT}
SELECT r.rental_id, r.customer_id, c.address_id, a.city_id, ci.city
FROM current_rental r
LEFT JOIN customer_account c ON r.customer_id = c.customer_id
LEFT JOIN address a ON c.address_id = a.address_id
LEFT JOIN city ci ON a.city_id = ci.city_id"""

RENTAL_PAYMENTS_SQL = f"""WITH {_CURRENT}, {_PAYMENTS}
SELECT r.rental_id, p.payment_id, p.amount, p.payment_date
FROM current_rental r LEFT JOIN unique_payment p ON r.rental_id = p.rental_id"""

RENTAL_FILMS_SQL = f"""WITH {_CURRENT}
SELECT r.rental_id, r.inventory_id, i.film_id, f.title
FROM current_rental r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id"""

FILM_CATEGORY_NAMES_SQL = """SELECT f.film_id, fc.category_id, cat.name AS category_name
FROM film f
LEFT JOIN film_category fc ON f.film_id = fc.film_id
LEFT JOIN category cat ON fc.category_id = cat.category_id"""

RENTAL_ACCOUNT_ADDRESS_SQL = f"""WITH {_CURRENT}
SELECT r.rental_id, r.rental_date, r.last_update AS last_rental_update, c.customer_id,
       c.first_name, c.last_update AS last_customer_update, c.address_id, a.address,
       a.last_update AS last_address_update
FROM current_rental r
LEFT JOIN customer_account c ON r.customer_id = c.customer_id
LEFT JOIN address a ON c.address_id = a.address_id"""

# --------------------------------------------------------------- filters --

RENTALS_IN_LOOKBACK_WINDOW_SQL = f"SELECT * FROM rental WHERE {_WINDOW}"

ACCOUNTS_WITH_CONSISTENT_FLAGS_SQL = (
    "SELECT * FROM customer_account WHERE CAST(activebool AS INTEGER) = active"
)

FILMS_RELEASED_BEFORE_SQL = "SELECT * FROM film WHERE release_year < year(current_date)"

FILMS_WITH_CLEAN_TITLES_SQL = f"SELECT * FROM film WHERE {_CLEAN_TITLE}"

FILMS_WITH_LONG_LENGTH_TEXT_SQL = """SELECT film_id, title, description, release_year, language_id,
       rental_duration, rental_rate, CAST(length AS VARCHAR) AS length, replacement_cost, rating,
       last_update, special_features, fulltext
FROM film WHERE length > 90"""

FILM_CATEGORIES_WITHOUT_HORROR_SQL = """SELECT fc.film_id, fc.category_id, cat.name
FROM film_category fc LEFT JOIN category cat ON fc.category_id = cat.category_id
WHERE cat.name <> 'Horror'"""

GOLD_CITIES_SQL = f"SELECT * FROM city WHERE city IN ({_GOLD_CITIES})"

PAYMENTS_OF_JUNE_SQL = """SELECT * FROM payment
WHERE payment_date BETWEEN TIMESTAMP '2005-06-01 00:00:00' AND TIMESTAMP '2005-06-30 00:00:00'"""

# ------------------------------------------------------------- streaming --

CURRENT_RENTALS_SQL = f"WITH {_CURRENT}\nSELECT * FROM current_rental"

DISTINCT_RENTAL_ROWS_SQL = (
    "SELECT DISTINCT *, CAST(rental_date AS DATE) AS partition_date FROM rental"
)

# ---------------------------------------------------------- catalog rows --

ACCOUNTS_SQL = "SELECT * FROM customer_account"

# ------------------------------------------------------ table inspection --

_DOCS = """docs AS (
  SELECT file_path, CASE WHEN json_valid(content) THEN content::JSON END AS j
  FROM table_metadata
)"""
_NEWEST = f"""{_DOCS},
parsed AS (
  SELECT file_path, j,
         json_extract_string(j, '$."table-uuid"') AS table_uuid,
         CAST(json_extract(j, '$."last-updated-ms"') AS BIGINT) AS updated_ms,
         CAST(json_extract(j, '$."last-sequence-number"') AS BIGINT) AS sequence_number,
         CAST(json_extract(j, '$."current-snapshot-id"') AS BIGINT) AS current_id
  FROM docs
),
newest AS (
  SELECT * FROM parsed WHERE table_uuid IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY table_uuid ORDER BY updated_ms DESC NULLS LAST, sequence_number DESC NULLS LAST) = 1
),
snaps AS (
  SELECT table_uuid,
         CAST(json_extract(s, '$."snapshot-id"') AS BIGINT) AS snapshot_id,
         CAST(json_extract(s, '$."parent-snapshot-id"') AS BIGINT) AS parent_id,
         CAST(json_extract(s, '$."sequence-number"') AS BIGINT) AS sequence_number,
         CAST(json_extract(s, '$."timestamp-ms"') AS BIGINT) AS ts,
         json_extract_string(s, '$."manifest-list"') AS manifest_list,
         json_extract_string(s, '$.summary.operation') AS operation,
         TRY_CAST(json_extract_string(s, '$.summary."added-data-files"') AS BIGINT) AS added_data_files,
         TRY_CAST(json_extract_string(s, '$.summary."added-records"') AS BIGINT) AS added_records,
         CAST(json_extract(s, '$."schema-id"') AS INTEGER) AS schema_id
  FROM (SELECT table_uuid, unnest(json_extract(j, '$.snapshots[*]')) AS s FROM newest)
),
log AS (
  SELECT table_uuid, pos,
         CAST(json_extract(e, '$."timestamp-ms"') AS BIGINT) AS ts,
         CAST(json_extract(e, '$."snapshot-id"') AS BIGINT) AS snapshot_id
  FROM (
    SELECT table_uuid, unnest(json_extract(j, '$."snapshot-log"[*]')) AS e,
           generate_subscripts(json_extract(j, '$."snapshot-log"[*]'), 1) AS pos
    FROM newest
  )
)"""

EXPIRABLE_SNAPSHOTS_SQL = f"""WITH {_NEWEST}
SELECT table_uuid, snapshot_id, make_timestamp(ts * 1000) AS committed_at, manifest_list
FROM snaps JOIN newest USING (table_uuid)
WHERE ts < updated_ms - 5 * 86400000 AND snapshot_id <> current_id"""

TABLE_METADATA_SCAN_SQL = f"""WITH {_DOCS}
SELECT file_path,
       json_extract_string(j, '$."table-uuid"') AS table_uuid,
       CAST(json_extract(j, '$."format-version"') AS INTEGER) AS format_version,
       json_extract_string(j, '$.location') AS location,
       CAST(json_extract(j, '$."last-sequence-number"') AS BIGINT) AS last_sequence_number,
       CAST(json_extract(j, '$."last-updated-ms"') AS BIGINT) AS last_updated_ms,
       CAST(json_extract(j, '$."current-schema-id"') AS INTEGER) AS current_schema_id,
       NULLIF(CAST(json_extract(j, '$."current-snapshot-id"') AS BIGINT), -1) AS current_snapshot_id,
       CAST(json_array_length(j, '$.snapshots') AS INTEGER) AS snapshot_count,
       json_extract_string(j, '$.properties.comment') AS comment
FROM docs"""

TABLE_SNAPSHOTS_SQL = f"""WITH {_NEWEST}
SELECT table_uuid, make_timestamp(ts * 1000) AS committed_at, snapshot_id, parent_id, operation,
       manifest_list, added_data_files, added_records
FROM snaps"""

TABLE_HISTORY_SQL = f"""WITH RECURSIVE {_NEWEST},
ancestors AS (
  SELECT table_uuid, current_id AS snapshot_id FROM newest
  WHERE current_id IS NOT NULL AND current_id <> -1
  UNION
  SELECT a.table_uuid, s.parent_id
  FROM ancestors a JOIN snaps s ON s.table_uuid = a.table_uuid AND s.snapshot_id = a.snapshot_id
  WHERE s.parent_id IS NOT NULL
)
SELECT l.table_uuid, make_timestamp(l.ts * 1000) AS made_current_at, l.snapshot_id,
       (SELECT max(s.parent_id) FROM snaps s
         WHERE s.table_uuid = l.table_uuid AND s.snapshot_id = l.snapshot_id) AS parent_id,
       EXISTS (SELECT 1 FROM ancestors a
               WHERE a.table_uuid = l.table_uuid AND a.snapshot_id = l.snapshot_id) AS is_current_ancestor
FROM log l"""

TABLE_METADATA_LOG_SQL = f"""WITH {_NEWEST},
entries AS (
  SELECT table_uuid, CAST(json_extract(e, '$."timestamp-ms"') AS BIGINT) AS ts,
         json_extract_string(e, '$."metadata-file"') AS metadata_file
  FROM (SELECT table_uuid, unnest(json_extract(j, '$."metadata-log"[*]')) AS e FROM newest)
  UNION ALL
  SELECT table_uuid, updated_ms, file_path FROM newest
),
latest AS (
  SELECT e.table_uuid, e.ts, e.metadata_file,
         (SELECT l.snapshot_id FROM log l WHERE l.table_uuid = e.table_uuid AND l.ts <= e.ts
          ORDER BY l.ts DESC, l.pos DESC LIMIT 1) AS latest_snapshot_id
  FROM entries e
)
SELECT t.table_uuid, make_timestamp(t.ts * 1000) AS changed_at, t.metadata_file, t.latest_snapshot_id,
       (SELECT max(s.schema_id) FROM snaps s
         WHERE s.table_uuid = t.table_uuid AND s.snapshot_id = t.latest_snapshot_id) AS latest_schema_id,
       (SELECT max(s.sequence_number) FROM snaps s
         WHERE s.table_uuid = t.table_uuid AND s.snapshot_id = t.latest_snapshot_id) AS latest_sequence_number
FROM latest t"""

# -------------------------------------------------------- column profile --

# Columns of the profiled tables; text columns are marked True.
_PROFILED_COLUMNS = {
    "rental": [("rental_id", False), ("rental_date", False), ("inventory_id", False),
               ("customer_id", False), ("return_date", False), ("staff_id", False),
               ("last_update", False)],
    "payment": [("payment_id", False), ("customer_id", False), ("staff_id", False),
                ("rental_id", False), ("amount", False), ("payment_date", False)],
    "customer_account": [("customer_id", False), ("store_id", False), ("first_name", True),
                         ("last_name", True), ("email", True), ("address_id", False),
                         ("activebool", False), ("create_date", False), ("last_update", False),
                         ("active", False)],
    "address": [("address_id", False), ("address", True), ("address2", True), ("district", True),
                ("city_id", False), ("postal_code", True), ("phone", True), ("last_update", False)],
    "city": [("city_id", False), ("city", True), ("country_id", False), ("last_update", False)],
    "category": [("category_id", False), ("name", True), ("last_update", False)],
    "film": [("film_id", False), ("title", True), ("description", True), ("release_year", False),
             ("language_id", False), ("rental_duration", False), ("rental_rate", False),
             ("length", False), ("replacement_cost", False), ("rating", True),
             ("last_update", False), ("special_features", False), ("fulltext", True)],
    "film_category": [("film_id", False), ("category_id", False), ("last_update", False)],
    "inventory": [("inventory_id", False), ("film_id", False), ("store_id", False),
                  ("last_update", False)],
    "table_metadata": [("file_path", True), ("content", True)],
    "txn_intake": [("created_date", True), ("transaction_id", True)],
}


def _profile_part(table: str, column: str, text: bool) -> str:
    blanks = (
        rf"count(*) FILTER (WHERE regexp_full_match({column}, '[ \t\n\r\f\x0B]*'))" if text else "0"
    )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, {blanks} AS blanks FROM {table}"
    )


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(table, column, text)
    for table, columns in _PROFILED_COLUMNS.items()
    for column, text in columns
)

CATALOG_INVENTORY_SQL = """SELECT 'spark_catalog' AS catalog, 'dvd_inv' AS namespace, table_name,
       true AS is_current
FROM (VALUES ('accounts_a'), ('accounts_b')) AS t(table_name)
WHERE (SELECT count(*) FROM customer_account) >= 0"""

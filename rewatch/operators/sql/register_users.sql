WITH ruled AS (
  SELECT user_id, email, login, password,
    CASE
      WHEN user_id IS NULL OR login IS NULL OR login = '' OR password IS NULL OR password = ''
        OR last_name IS NULL OR last_name = '' OR first_name IS NULL OR first_name = ''
        OR birth_date IS NULL OR email IS NULL OR email = '' OR signed_up_at IS NULL
        OR newsletter IS NULL OR newsletter = '' OR country IS NULL OR country = '' THEN 'not_null'
      WHEN length(login) > 128 OR length(last_name) > 128 OR length(first_name) > 128 OR length(country) > 128
        OR length(password) > 255 OR length(email) > 255 THEN 'length'
      WHEN newsletter NOT IN ('N', 'Y') THEN 'domain'
    END AS early
  FROM users
),
email_lowest AS (SELECT email, min(user_id) AS lo FROM ruled WHERE early IS NULL GROUP BY email),
after_email AS (
  SELECT r.user_id, r.login, r.password,
         coalesce(r.early, CASE WHEN r.user_id <> e.lo THEN 'unique_email' END) AS rule
  FROM ruled r LEFT JOIN email_lowest e ON r.early IS NULL AND r.email = e.email
),
login_lowest AS (
  SELECT login, password, min(user_id) AS lo FROM after_email WHERE rule IS NULL GROUP BY login, password
)
SELECT a.user_id,
       coalesce(a.rule, CASE WHEN a.user_id <> l.lo THEN 'unique_login_password' END) IS NULL AS accepted,
       coalesce(a.rule, CASE WHEN a.user_id <> l.lo THEN 'unique_login_password' END) AS rule
FROM after_email a LEFT JOIN login_lowest l ON a.rule IS NULL AND a.login = l.login AND a.password = l.password

SELECT user_id, count(*) AS rows, least(count(*), 300) AS accepted, count(*) - least(count(*), 300) AS rejected
FROM favourites
GROUP BY user_id

-- Age profile of the users named in the batch topic, with the time each age was last seen.
SELECT user.age, count(*) AS users, max(publish_time) AS last_seen
FROM user_batch LATERAL VIEW explode(users) AS user
GROUP BY user.age

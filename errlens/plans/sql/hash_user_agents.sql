SELECT DISTINCT id, sha256(user_agent) AS user_agent_hash FROM requests

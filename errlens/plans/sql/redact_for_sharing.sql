-- The same rules and site values as the request-stack redaction, over occurrence messages.
SELECT id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(message, 'learn.example.org', '[IP_ADDRESS]'), '/srv/www/app', '[APP_ROOT]'), '/srv/www', '[SERVER_ROOT]'), '/var/www/html', '[DOC_ROOT]'), '/var/www/html', '[DOC_ROOT]'), '/var/www', '[WEB_ROOT]'), 'campus1', '[CLIENT_ID]'), '\b(10|127|172|192)\.\d{1,3}\.\d{1,3}\.\d{1,3}\b', '[IP_ADDRESS]', 'g'), 'https?://[^\s''\"<>]+', '[URL]', 'g'), '/[a-zA-Z0-9/._-]*/app[a-zA-Z0-9/._-]*', '[APP_PATH]', 'g'), '[A-Z]:\\[a-zA-Z0-9\\._-]*', '[WIN_PATH]', 'g'), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', '[EMAIL]', 'g'), 'mysql:host=[^;]+;', 'mysql:host=[DB_HOST];', 'g'), 'host=[^;]+;', 'host=[DB_HOST];', 'g'), 'Server at \S+ Port \d+', 'Server at [HOSTNAME] Port [PORT]', 'g') AS message FROM occurrences

SELECT DISTINCT symbol, website,
       website.replace('android-app://', '').replace('http://', '').replace('https://', '')
              .split_part('/', 1).split_part('?', 1) AS host,
       coalesce(array_to_string(string_split(replace(replace(website, 'http://', ''), 'https://', ''), '/')[2:], '/')
                .split_part('?', 1), '') AS path,
       nullif(website.split_part('utm_source=', 2).split_part('&', 1), '') AS utm_source,
       nullif(website.split_part('utm_medium=', 2).split_part('&', 1), '') AS utm_medium
FROM raw_company WHERE website IS NOT NULL

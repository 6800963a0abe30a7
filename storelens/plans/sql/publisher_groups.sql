SELECT developer_id, group_id, count(*) OVER g AS group_accounts,
       CAST(sum(apps) OVER g AS BIGINT) AS group_apps, CAST(sum(installs) OVER g AS BIGINT) AS group_installs
FROM (
  WITH RECURSIVE
  accounts AS (
    SELECT developer_id, count(*) AS apps, sum(coalesce(min_installs, 0)) AS installs
    FROM store_listings WHERE trim(developer_id) != '' GROUP BY developer_id
  ),
  contacts AS (
    SELECT developer_id, 'email ' || lower(trim(developer_email)) AS contact FROM store_listings
    WHERE trim(developer_id) != '' AND trim(developer_email) != ''
    UNION
    SELECT developer_id, 'website ' || lower(trim(developer_website)) FROM store_listings
    WHERE trim(developer_id) != '' AND trim(developer_website) != ''
  ),
  linked AS (
    SELECT DISTINCT a.developer_id AS a, b.developer_id AS b FROM contacts AS a JOIN contacts AS b USING (contact)
  ),
  reached AS (
    SELECT developer_id AS account, developer_id AS other FROM accounts
    UNION
    SELECT account, b FROM reached JOIN linked ON other = a
  )
  SELECT developer_id, apps, installs, min(other) AS group_id
  FROM accounts JOIN reached ON account = developer_id
  GROUP BY developer_id, apps, installs
)
WINDOW g AS (PARTITION BY group_id)

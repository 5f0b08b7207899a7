-- Every required tab of every order spreadsheet, and whether it is there.
-- uses: target_files
SELECT wanted.* EXCLUDE (title), tab.title IS NOT NULL AS found
FROM (SELECT *, unnest(['order', 'shipping', 'cancel', 'expired']) AS sheet_kind,
                unnest(['注文', '出荷', 'キャンセル', '期限切れ']) AS title
      FROM target_files) wanted
LEFT JOIN sheet_tabs tab USING (source, source_file_id, title)

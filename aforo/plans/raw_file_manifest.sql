-- Downloadable files of the listing: decoded names and URLs percent-encoded with :/?&=% kept.
SELECT entry_id,
       url_decode(name) AS file_name,
       replace(replace(replace(replace(replace(replace(url_encode(download_url),
               '%3A', ':'), '%2F', '/'), '%3F', '?'), '%26', '&'), '%3D', '='), '%25', '%') AS safe_url,
       size
FROM file_listing
WHERE type = 'file' AND download_url IS NOT NULL AND download_url <> ''

-- uses: timed_polls
SELECT file_id, polled_at, modified_text, instant AS modified_time FROM timed_polls

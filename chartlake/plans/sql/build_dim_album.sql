WITH silver AS $newest_silver,
$star
SELECT * FROM dim_album

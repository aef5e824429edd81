-- Final rounded recommended limits with flags.
{limit_model}
SELECT * FROM recommend

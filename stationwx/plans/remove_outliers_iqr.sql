-- Joined rows kept by the IQR stage alone.
{iqr_survivors}
